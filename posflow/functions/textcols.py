"""Text checks used by validation and change detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits, after trimming ASCII spaces.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """NULL or the empty string: a missing field."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing ASCII spaces only (not tabs or other blanks)."""
    return F.trim(_col(c))


def integer_value(c: Column | str) -> Column:
    """The signed 64-bit integer a text field holds, else NULL.

    Full-width digits, thousands separators, dashes and out-of-range values
    give NULL.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("bigint"))


def is_integer_text(c: Column | str) -> Column:
    return integer_value(c).isNotNull()


def decimal_value(c: Column | str) -> Column:
    """A plain decimal number (digits, optional sign and point) as decimal(38,9), else NULL."""
    t = trim_spaces(c)
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), t.try_cast("decimal(38,9)"))


def differs(a: Column | str, b: Column | str) -> Column:
    """Null-safe inequality: NULL equals NULL, NULL differs from any value."""
    return ~_col(a).eqNullSafe(_col(b))
