"""Sales operators: the UTC fact, the 11-day JST window and summary,
retention, and the wide denormalized table.

A sale has three dates: the delivery date of its file (staging partition),
its JST business date (staging ``purchase_date`` text and the summary's date)
and its UTC date (the fact's ``purchase_date`` and partition).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posflow.functions.timecols import (
    JST_OFFSET_HOURS,
    date_text,
    hours,
    jst_date_of,
    months_back,
    strict_text_date,
    text_date,
    to_date_value,
    utc_date_of,
    utc_instant,
    utc_time_of,
)
from posflow.operators import joins
from posflow.operators.joins import join_dimension, rows_at_most
from posflow.tables import SALES_FACT, WIDE_SALES_COLUMNS

SUMMARY_DAYS_BACK = 10
PURGE_MONTHS_BY_INSTANT = 27
PURGE_MONTHS_BY_DATE = 26

# Codes of a product, and the keys of the tables that they refer to.
PRODUCT_CLASSES = {"item_code": "item_code", "maker_code": "maker_code", "brand_code": "brand_code", "soo_item": "soo_code"}

_FACT_TAIL = ["office", "member", "jan_code", "amount", "quantity", "profit", "posnumber", "sheetnumber", "dummy"]


def build_sales(staging: DataFrame, offset_hours: int = JST_OFFSET_HOURS) -> DataFrame:
    """Sales staging to the UTC fact, one row out per row in.

    ``purchase_timestamp`` is the JST date and time minus the offset;
    ``purchase_date`` and ``purchase_time`` are rederived in UTC, so sales
    before 09:00 JST fall on the previous date. ``delivery_date`` is dropped.
    An invalid date or time fails the job.
    """
    ts = utc_instant("purchase_date", "purchase_time", offset_hours)
    return (
        staging.withColumn("purchase_timestamp", ts)
        .select(
            "purchase_timestamp",
            utc_date_of("purchase_timestamp").alias("purchase_date"),
            utc_time_of("purchase_timestamp").alias("purchase_time"),
            *_FACT_TAIL,
        )
    )


def window_bounds(as_of: dt.date | str, days_back: int = SUMMARY_DAYS_BACK) -> tuple[dt.date, dt.date]:
    end = to_date_value(as_of)
    return end - dt.timedelta(days=days_back), end


def trailing_days(staging: DataFrame, as_of: dt.date | str, days_back: int = SUMMARY_DAYS_BACK) -> DataFrame:
    """Staging rows whose JST ``purchase_date`` lies in ``[as_of - days_back, as_of]``.

    The fixed-width text range is tested first so the Parquet scan can skip
    row groups; the parsed date then decides exactly.
    """
    start, end = window_bounds(as_of, days_back)
    d = text_date("purchase_date")
    return staging.where(
        F.col("purchase_date").between(date_text(start), date_text(end))
        & d.between(F.lit(start), F.lit(end))
    )


def daily_summary(fact: DataFrame, as_of: dt.date | str, days_back: int = SUMMARY_DAYS_BACK) -> DataFrame:
    """Per JST date in the window: summed amount and number of lines.

    Works on the fact: the JST date is that of ``purchase_timestamp`` plus 9
    hours. A bound on the UTC ``purchase_date`` (one day wider) lets a
    day-partitioned fact prune partitions. Days without sales have no row.
    """
    start, end = window_bounds(as_of, days_back)
    jst = jst_date_of("purchase_timestamp")
    return (
        fact.where(F.col("purchase_date").between(F.lit(start - dt.timedelta(days=1)), F.lit(end)))
        .withColumn("jst_date", jst)
        .where(F.col("jst_date").between(F.lit(start), F.lit(end)))
        .groupBy("jst_date")
        .agg(F.sum("amount").alias("amount_daily"), F.count(F.lit(1)).alias("count_number"))
        .select(F.col("jst_date").alias("purchase_date"), "amount_daily", "count_number")
    )


def summary_from_staging(staging: DataFrame, as_of: dt.date | str, days_back: int = SUMMARY_DAYS_BACK) -> DataFrame:
    """The daily summary straight from staging: window first, then the fact."""
    return daily_summary(build_sales(trailing_days(staging, as_of, days_back)), as_of, days_back)


def summary_newest_first(summary: DataFrame) -> DataFrame:
    return summary.orderBy(F.desc("purchase_date"))


def instant_cutoff(as_of: dt.date | str, months: int = PURGE_MONTHS_BY_INSTANT) -> dt.datetime:
    """00:00 UTC on the first of ``as_of``'s month, ``months`` earlier."""
    d = months_back(to_date_value(as_of), months)
    return dt.datetime(d.year, d.month, d.day)


def retain_by_instant(
    staging: DataFrame, as_of: dt.date | str, months: int = PURGE_MONTHS_BY_INSTANT
) -> DataFrame:
    """Staging rows whose UTC instant is at or after the cutoff (09:00 JST).

    Lines of the cutoff's JST day before 09:00 are purged. Every date is parsed:
    one that can't be read fails the job, as its line could be wrongly deleted.
    """
    cutoff = instant_cutoff(as_of, months)
    return staging.where(utc_instant("purchase_date", "purchase_time") >= F.lit(cutoff).cast("timestamp_ntz"))


def retain_by_date(
    staging: DataFrame, as_of: dt.date | str, months: int = PURGE_MONTHS_BY_DATE, date_col: str = "purchase_date"
) -> DataFrame:
    """Rows whose JST ``yyyyMMdd`` date is on or after the first of the month ``months`` back.

    A date that can't be read fails the job.
    """
    cutoff = months_back(to_date_value(as_of), months)
    return staging.where(strict_text_date(date_col) >= F.lit(cutoff))


def retain_fact_by_date(fact: DataFrame, as_of: dt.date | str, months: int = PURGE_MONTHS_BY_DATE) -> DataFrame:
    """Fact rows whose UTC ``purchase_date`` (the partition) is on or after the cutoff."""
    cutoff = months_back(to_date_value(as_of), months)
    return fact.where(F.col("purchase_date") >= F.lit(cutoff))


def product_wide(
    products: DataFrame, items: DataFrame, makers: DataFrame, brands: DataFrame, soo: DataFrame
) -> DataFrame:
    """Products left-joined to their four classification dimensions.

    Repeated dimension keys multiply the product's rows. The four joins run
    on the product master, which is far smaller than the fact.
    """
    p = products.select(
        F.col("jan_code").alias("p_jan_code"),
        "jan_name",
        "check_flag",
        F.col("item_code").alias("p_item_code"),
        F.col("maker_code").alias("p_maker_code"),
        F.col("brand_code").alias("p_brand_code"),
        F.col("soo_item").alias("p_soo_item"),
    )
    it = items.drop("dummy")
    mk = makers.drop("dummy")
    br = brands.drop("dummy")
    so = soo.drop("dummy")
    out = join_dimension(p, it, [("p_item_code", "item_code")])
    out = join_dimension(out, mk, [("p_maker_code", "maker_code")])
    out = join_dimension(out, br, [("p_brand_code", "brand_code")])
    out = join_dimension(out, so, [("p_soo_item", "soo_code")])
    return out.drop("p_item_code", "p_maker_code", "p_brand_code", "p_soo_item")


def denormalize_sales(
    fact: DataFrame,
    members: DataFrame,
    products: DataFrame,
    offices: DataFrame,
    items: DataFrame,
    makers: DataFrame,
    brands: DataFrame,
    soo: DataFrame,
    cluster_by: str | None = None,
) -> DataFrame:
    """The wide 49-column sales table.

    Left joins on exact text; key columns come from the dimension side, so an
    unmatched line has NULL codes; repeated dimension keys multiply lines.
    Tables too large to broadcast come first: classifications join the products,
    and members, products and offices join the fact, salted on hot keys. The small
    ones follow without a shuffle. cluster_by: a fact column by which lines are brought
    together between the two, while they are still narrow, for a partitioned write.
    """
    salt = ["purchase_timestamp", "posnumber", "sheetnumber", "amount"]
    out = fact.select(
        "purchase_timestamp",
        "purchase_date",
        "purchase_time",
        "amount",
        "quantity",
        "profit",
        "posnumber",
        "sheetnumber",
        F.col("member").alias("f_member"),
        F.col("jan_code").alias("f_jan_code"),
        F.col("office").alias("f_office"),
    )
    p = products.select("jan_code", "jan_name", "check_flag", *[F.col(c).alias(f"p_{c}") for c in PRODUCT_CLASSES])
    small = []
    for dim, (code, key) in zip((items, makers, brands, soo), PRODUCT_CLASSES.items(), strict=True):
        if rows_at_most(dim, joins.BROADCAST_MAX_ROWS):
            small.append((dim.drop("dummy"), f"p_{code}", key))
        else:
            p = join_dimension(p, dim.drop("dummy"), [(f"p_{code}", key)])
    sides = [(members.drop("dummy"), "f_member", "member_code"), (p, "f_jan_code", "jan_code")]
    for dim, column, key in [*sides, (offices.drop("dummy"), "f_office", "office_code")][::-1]:
        if rows_at_most(dim, joins.BROADCAST_MAX_ROWS):
            small.insert(0, (dim, column, key))
        else:
            out = join_dimension(out, dim, [(column, key)], salt_from=salt)
    if cluster_by:
        out = out.hint("rebalance", cluster_by)
    for dim, column, key in small:
        out = out.join(F.broadcast(dim), out[column] == dim[key], "left")
    return out.select(*WIDE_SALES_COLUMNS)


FACT_COLUMNS = SALES_FACT.fieldNames()


def jst_hour(time_text: str = "purchase_time"):
    return F.substring(F.col(time_text), 1, 2).cast("int")


def jst_month_of(instant: str = "purchase_timestamp"):
    return F.trunc(F.to_date(F.col(instant) + hours(JST_OFFSET_HOURS)), "month")
