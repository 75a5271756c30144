"""Time columns: JST text to UTC instants and back, strict and lenient date parsing.

JST is a fixed UTC+9 with no daylight saving. Every expression here avoids
the session time zone: ``to_timestamp_ntz``, casts of zone-less timestamps
and ``try_to_date`` do not depend on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

JST_OFFSET_HOURS = 9

_STAMP_TEXT = r"^(?!0000)[0-9]{14}$"
_DATE_TEXT = r"^(?!0000)[0-9]{8}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hours(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(n))


def jst_wall_time(date_text: Column | str, time_text: Column | str) -> Column:
    """``yyyyMMdd`` + ``HHmmss`` text as a zone-less JST wall-clock timestamp.

    Any value that is not a real date and time (``240000``, ``83000``, year
    0000, ``20200230``) fails the job instead of giving NULL.
    """
    raw = F.concat(_col(date_text), _col(time_text))
    parsed = F.when(raw.rlike(_STAMP_TEXT), F.to_timestamp_ntz(raw, F.lit("yyyyMMddHHmmss")))
    return F.coalesce(
        parsed,
        F.raise_error(F.concat(F.lit("invalid JST date and time: "), F.coalesce(raw, F.lit("NULL")))),
    )


def utc_instant(date_text: Column | str, time_text: Column | str, offset_hours: int = JST_OFFSET_HOURS) -> Column:
    """The UTC instant of a JST date and time, as ``timestamp_ntz``."""
    return jst_wall_time(date_text, time_text) - hours(offset_hours)


def jst_date_of(instant: Column | str, offset_hours: int = JST_OFFSET_HOURS) -> Column:
    """The JST calendar date of a UTC ``timestamp_ntz`` instant."""
    return F.to_date(_col(instant) + hours(offset_hours))


def utc_date_of(instant: Column | str) -> Column:
    return F.to_date(_col(instant))


def utc_time_of(instant: Column | str) -> Column:
    """``HH:mm:ss`` of a zone-less timestamp, taken from its text form."""
    return F.substring(_col(instant).cast("string"), 12, 8)


def text_date(text: Column | str) -> Column:
    """Lenient ``yyyyMMdd`` text to DATE: NULL unless a real 8-digit date."""
    c = _col(text)
    return F.when(c.rlike(_DATE_TEXT), F.try_to_date(c, "yyyyMMdd"))


def strict_text_date(text: Column | str, what: str = "date") -> Column:
    """``yyyyMMdd`` text to DATE, failing the job on a value that is not a date."""
    c = _col(text)
    return F.coalesce(
        text_date(c),
        F.raise_error(F.concat(F.lit(f"invalid {what}: "), F.coalesce(c, F.lit("NULL")))),
    )


def date_text(d: dt.date) -> str:
    return d.strftime("%Y%m%d")


def months_back(as_of: dt.date, months: int) -> dt.date:
    """First day of ``as_of``'s month, ``months`` months earlier."""
    total = as_of.year * 12 + (as_of.month - 1) - months
    return dt.date(total // 12, total % 12 + 1, 1)


def to_date_value(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
