"""The nine landed feeds: column order, types, required fields, error budgets
and destination tables.

Every feed is a headerless gzip CSV whose fields bind by position. A field is
text, a 64-bit integer (``int``) or a ``decimal(38,9)`` number (``numeric``).
Required fields must be present and non-empty; the budget is the number of bad
lines a single file may have and still load (its bad lines are skipped).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

TEXT = "text"
INT = "int"
NUMERIC = "numeric"

DECIMAL = T.DecimalType(38, 9)


@dataclass(frozen=True)
class FeedField:
    name: str
    kind: str = TEXT
    required: bool = False

    @property
    def spark_type(self) -> T.DataType:
        if self.kind == INT:
            return T.LongType()
        if self.kind == NUMERIC:
            return DECIMAL
        return T.StringType()


@dataclass(frozen=True)
class Feed:
    name: str
    destination: str
    fields: tuple[FeedField, ...]
    max_bad_rows: int
    by_delivery: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def text_schema(self) -> T.StructType:
        """Every field as nullable text: the schema files are scanned with."""
        return T.StructType([T.StructField(f.name, T.StringType(), True) for f in self.fields])

    @property
    def typed_schema(self) -> T.StructType:
        """The staging table's schema once lines are type-checked."""
        return T.StructType([T.StructField(f.name, f.spark_type, True) for f in self.fields])


def _fields(spec: str, required: str = "", ints: str = "", numerics: str = "") -> tuple[FeedField, ...]:
    req = set(required.split())
    ints_ = set(ints.split())
    nums = set(numerics.split())
    out = []
    for name in spec.split():
        kind = INT if name in ints_ else NUMERIC if name in nums else TEXT
        out.append(FeedField(name, kind, required == "*" or name in req))
    return tuple(out)


# Feed definitions: column order, required fields, numeric types, bad-line
# budgets and destinations. A "*" marks every field required.
FEEDS: dict[str, Feed] = {
    "transaction": Feed(
        "transaction",
        "transaction_source",
        _fields(
            "purchase_date purchase_time office member jan_code amount quantity profit "
            "posnumber sheetnumber dummy",
            required="*",
            numerics="amount quantity profit",
        ),
        max_bad_rows=0,
        by_delivery=True,
    ),
    "jan": Feed(
        "jan",
        "jan_source",
        _fields(
            "jan_code jan_name item_code check_flag maker_code brand_code soo_item dummy",
            required="jan_code jan_name dummy",
        ),
        max_bad_rows=10,
    ),
    "member": Feed(
        "member",
        "member_source",
        _fields(
            "member_code sex birthyear zip belong admission_date dummy",
            required="member_code sex birthyear dummy",
            ints="birthyear admission_date",
        ),
        max_bad_rows=40,
    ),
    "old_new_id": Feed(
        "old_new_id",
        "old_new_id_source",
        _fields("old_id new_id dummy", required="*"),
        max_bad_rows=10,
    ),
    "item": Feed(
        "item",
        "item",
        _fields(
            "item_code item_code_name item_code1 item_code1_name item_code2 item_code2_name "
            "item_code3 item_code3_name dummy"
        ),
        max_bad_rows=30,
    ),
    "SOO_item": Feed(
        "SOO_item",
        "SOO_item",
        _fields(
            "soo_code soo_code_name soo_code1 soo_code1_name soo_code2 soo_code2_name "
            "soo_code3 soo_code3_name dummy",
            required="*",
        ),
        max_bad_rows=70,
    ),
    "office": Feed(
        "office",
        "office",
        _fields(
            "office_code office_name region_code region_name zone_code zone_name size location "
            "store_type sub_type pharmacy alcohol dummy",
            required="*",
        ),
        max_bad_rows=10,
    ),
    "maker": Feed("maker", "maker", _fields("maker_code maker_name dummy", required="*"), max_bad_rows=4000),
    "brand": Feed("brand", "brand", _fields("brand_code brand_name dummy", required="*"), max_bad_rows=70),
}

# The five dimensions that are loaded directly and replaced whole.
SNAPSHOT_FEEDS = ("office", "maker", "brand", "item", "SOO_item")

# Staging column of a sales line that names its delivery (the file's date).
DELIVERY_COLUMN = "delivery_date"


def feed(name: str) -> Feed:
    try:
        return FEEDS[name]
    except KeyError as exc:
        raise ValueError(f"unknown feed {name!r}") from exc
