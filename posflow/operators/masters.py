"""Product and member masters: deduplicate staging, parse dates, upsert, and
report what a merge would change.

Masters are type-1 dimensions: a merge overwrites every attribute of a
matching code (NULLs included), inserts new codes and keeps absent ones; there
is no history and nothing is deleted. Codes compare as exact text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posflow.feeds import FEEDS
from posflow.functions.textcols import differs
from posflow.operators.joins import broadcast_if_small
from posflow.operators.validation import good_rows

PRODUCT_KEY = "jan_code"
MEMBER_KEY = "member_code"
PRODUCT_ATTRS = ["jan_name", "item_code", "check_flag", "maker_code", "brand_code", "soo_item", "dummy"]
MEMBER_ATTRS = ["sex", "birthyear", "zip", "belong", "admission_date", "dummy"]


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One whole row per key: the first by ``order_by`` ascending, NULLs last.

    ``row_number() = 1`` plans as a partial window group limit before the
    shuffle, so each map task forwards at most one row per key and a hot key
    cannot pile up in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.asc_nulls_last(c) for c in order_by])
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def staged_products(product_lines: DataFrame) -> DataFrame:
    """Good product feed lines (required fields present), eight feed columns."""
    return good_rows(product_lines, FEEDS["jan"])


def staged_members(member_lines: DataFrame) -> DataFrame:
    """Good member feed lines with integer ``birthyear`` and ``admission_date``."""
    return good_rows(member_lines, FEEDS["member"])


def dedupe_products(staging: DataFrame) -> DataFrame:
    return dedupe(staging.select(PRODUCT_KEY, *PRODUCT_ATTRS), [PRODUCT_KEY], PRODUCT_ATTRS)


def dedupe_members(staging: DataFrame) -> DataFrame:
    return dedupe(staging.select(MEMBER_KEY, *MEMBER_ATTRS), [MEMBER_KEY], MEMBER_ATTRS)


def admission_date(value: Column | str) -> Column:
    """Integer ``yyyymmdd`` to DATE; anything but a real 8-digit date gives NULL."""
    c = F.col(value) if isinstance(value, str) else value
    text = c.cast("string")
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def parse_admission_date(members: DataFrame) -> DataFrame:
    """Replace the integer ``admission_date`` with a date; rows are never dropped."""
    return members.withColumn("admission_date", admission_date("admission_date"))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``: source rows win whole.

    Anti join plus union rather than a full outer join, so a small source
    (the usual nightly delta) is broadcast and the master is never shuffled.
    """
    src = source.select(*target.columns)
    src_keys = broadcast_if_small(src.select(*keys).distinct())
    kept = target.join(src_keys, list(keys), "left_anti")
    return kept.unionByName(src)


def upsert_products(target: DataFrame, deduped: DataFrame) -> DataFrame:
    return upsert(target, deduped, [PRODUCT_KEY])


def upsert_members(target: DataFrame, deduped_parsed: DataFrame) -> DataFrame:
    return upsert(target, deduped_parsed, [MEMBER_KEY])


def change_report(source: DataFrame, target: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Per source key: ``insert``, ``update`` or ``same``, and how many attributes differ."""
    t = target.select(F.col(key).alias("__k"), *[F.col(c).alias(f"__t_{c}") for c in attrs], F.lit(True).alias("__in"))
    t = broadcast_if_small(t)
    j = source.join(t, source[key] == t["__k"], "left")
    n = None
    for c in attrs:
        term = F.when(differs(F.col(c), F.col(f"__t_{c}")), 1).otherwise(0)
        n = term if n is None else n + term
    inserted = F.col("__in").isNull()
    changed = F.when(inserted, F.lit(len(attrs))).otherwise(n).cast("int")
    action = F.when(inserted, "insert").when(changed > 0, "update").otherwise("same")
    return j.select(F.col(key), action.alias("action"), changed.alias("changed_columns"))


def product_change_report(deduped: DataFrame, target: DataFrame) -> DataFrame:
    return change_report(deduped, target, PRODUCT_KEY, PRODUCT_ATTRS)


def member_change_report(deduped_parsed: DataFrame, target: DataFrame) -> DataFrame:
    return change_report(deduped_parsed, target, MEMBER_KEY, MEMBER_ATTRS)


def conflicting_feed_keys(staging_with_uploads: DataFrame) -> DataFrame:
    """Product codes staged with at least two different rows.

    ``rows`` counts lines, ``distinct_rows`` distinct eight-column rows,
    ``uploads`` distinct uploads carrying the code.
    """
    cols = [PRODUCT_KEY, *PRODUCT_ATTRS]
    return (
        staging_with_uploads.groupBy(PRODUCT_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*cols)).alias("distinct_rows"),
            F.count_distinct("upload_id").alias("uploads"),
        )
        .where(F.col("distinct_rows") >= 2)
    )
