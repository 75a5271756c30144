"""Warehouse jobs: the nightly refresh, its sales-only fallback, and the steps
they are made of.

A warehouse folder holds the staging tables (``jan_source``,
``member_source``, ``old_new_id_source``, ``transaction_source``) and the
published ones (``jan``, ``member``, ``old_new_id``, ``transaction``,
``transaction_summary``, ``update`` and the five snapshot dimensions). Each
step reads what the previous one wrote, so a lost executor recomputes from
the last written table, not from the start of the night.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posflow.functions.timecols import text_date, utc_date_of, utc_instant
from posflow.operators import identity, masters, sales
from posflow.operators.joins import multiple_matches, rows_at_most
from posflow.plans.common import job_date, scheduled_refresh_time
from posflow.sinks.tables import append_refresh_marker, ensure_table, replace_table, restore_interrupted, write_by_day
from posflow.tables import MEMBER_MASTER, PRODUCT_MASTER, read_table
from posflow.workspace import fresh_dir, remove_own

log = logging.getLogger(__name__)


@dataclass
class Written:
    table_name: str
    rows: int
    changed: int | None = None


def merge_product_master(spark: SparkSession, warehouse: str) -> Written:
    """Ensure the master, deduplicate the staging in place, merge, rewrite the master."""
    ensure_table(spark, warehouse, "jan", PRODUCT_MASTER)
    staged = dedupe_staging_in_place(spark, warehouse, "jan_source")
    target = read_table(spark, warehouse, "jan")
    changed = masters.product_change_report(staged, target).where(F.col("action") != "same").count()
    merged = replace_table(masters.upsert_products(target, staged), warehouse, "jan")
    return Written("jan", merged.count(), changed)


def merge_member_master(spark: SparkSession, warehouse: str) -> Written:
    """As for products; admission dates are parsed between dedupe and merge."""
    ensure_table(spark, warehouse, "member", MEMBER_MASTER)
    staged = dedupe_staging_in_place(spark, warehouse, "member_source")
    source = masters.parse_admission_date(staged)
    target = read_table(spark, warehouse, "member")
    changed = masters.member_change_report(source, target).where(F.col("action") != "same").count()
    merged = replace_table(masters.upsert_members(target, source), warehouse, "member")
    return Written("member", merged.count(), changed)


def dedupe_staging_in_place(spark: SparkSession, warehouse: str, name: str = "jan_source") -> DataFrame:
    """Replace a master staging table with its own deduplicated rows; stopping midway loses none."""
    staged = read_table(spark, warehouse, name)
    deduped = masters.dedupe_products(staged) if name == "jan_source" else masters.dedupe_members(staged)
    return replace_table(deduped, warehouse, name)


def rebuild_id_links(spark: SparkSession, warehouse: str) -> Written:
    """Distinct staged links, greatest new ID per old ID, one hop forward; rewrite the link table."""
    src = read_table(spark, warehouse, "old_new_id_source")
    return _write_links(spark, warehouse, identity.keep_greatest_new_id(identity.distinct_id_links(src)))


def advance_stored_links(spark: SparkSession, warehouse: str) -> Written:
    """The fallback's link step: re-apply greatest-new-ID and one hop to the stored table."""
    stored = read_table(spark, warehouse, "old_new_id")
    return _write_links(spark, warehouse, identity.keep_greatest_new_id(stored))


def _write_links(spark: SparkSession, warehouse: str, greatest: DataFrame) -> Written:
    """Advance one hop into a scratch copy (with a moved flag), then replace the link table from it."""
    flagged = identity.advance_id_links(greatest, with_flag=True)
    scratch = fresh_dir(spark, "links")
    flagged.write.mode("overwrite").parquet(scratch)
    staged = spark.read.parquet(scratch)
    moved = staged.where(F.col("moved")).count()
    links = replace_table(staged.drop("moved"), warehouse, "old_new_id")
    remove_own(spark, scratch)
    return Written("old_new_id", links.count(), moved)


def remap_staging(spark: SparkSession, warehouse: str) -> Written:
    """Remap reissued members over the whole sales staging, in place.

    Changed lines are counted before the write, on the member column alone. With
    links that can be broadcast, lines stay in the tasks that read their delivery.
    """
    st = read_table(spark, warehouse, "transaction_source")
    links = read_table(spark, warehouse, "old_new_id")
    ambiguous = multiple_matches(st, links, "member", "old_id").count()
    if ambiguous:
        log.warning("%d sales members match several link rows (copies differing only in dummy)", ambiguous)
    flagged = identity.remap_members(st, links, with_flag=True)
    changed = flagged.where("member_changed").count()
    moved = not rows_at_most(links, identity.BROADCAST_LINKS)
    out = replace_table(flagged.drop("member_changed"), warehouse, "transaction_source", cluster=moved)
    return Written("transaction_source", out.count(), changed)


def rebuild_fact(spark: SparkSession, warehouse: str) -> Written:
    """Rebuild the UTC fact from the staging, partitioned by UTC date.

    Most lines of a delivery are of the day before it, and are written by the tasks that
    read the delivery. Only the others, such as late ones, are brought together by day.
    """
    staging = read_table(spark, warehouse, "transaction_source")
    usual = F.coalesce(utc_date_of(utc_instant("purchase_date", "purchase_time")) == F.date_sub(text_date("delivery_date"), 1), F.lit(False))
    others = sales.build_sales(staging.where(~usual)).hint("rebalance", "purchase_date")
    out = write_by_day(sales.build_sales(staging.where(usual)).unionByName(others), warehouse, "transaction", cluster=False)
    return Written("transaction", out.count())


def publish_summary(spark: SparkSession, warehouse: str, as_of: dt.date) -> Written:
    """Replace the 11-day summary, read from the day-partitioned fact (pruned to 12 days)."""
    fact = read_table(spark, warehouse, "transaction")
    out = replace_table(sales.daily_summary(fact, as_of), warehouse, "transaction_summary")
    return Written("transaction_summary", out.count())


def publish_marker(spark: SparkSession, warehouse: str, now: dt.datetime) -> Written:
    out = append_refresh_marker(spark, warehouse, now)
    return Written("update", out.count())


def publish_wide_table(spark: SparkSession, warehouse: str) -> Written:
    """The optional wide table over the warehouse's own masters and dimensions."""
    fact = read_table(spark, warehouse, "transaction")
    wide = sales.denormalize_sales(
        fact,
        members=read_table(spark, warehouse, "member"),
        products=read_table(spark, warehouse, "jan"),
        offices=read_table(spark, warehouse, "office"),
        items=read_table(spark, warehouse, "item"),
        makers=read_table(spark, warehouse, "maker"),
        brands=read_table(spark, warehouse, "brand"),
        soo=read_table(spark, warehouse, "SOO_item"),
        cluster_by="purchase_date",
    )
    out = write_by_day(wide, warehouse, "denormalization", cluster=False)
    return Written("denormalization", out.count())


def _sales_tail(spark: SparkSession, warehouse: str, as_of: dt.date, now: dt.datetime, denormalize: bool) -> list[Written]:
    out = [remap_staging(spark, warehouse), rebuild_fact(spark, warehouse)]
    if denormalize:
        out.append(publish_wide_table(spark, warehouse))
    out.append(publish_summary(spark, warehouse, as_of))
    out.append(publish_marker(spark, warehouse, now))
    return out


def _begin(spark: SparkSession, warehouse: str, as_of, now) -> tuple[dt.date, dt.datetime]:
    """The run date and refresh time, once tables that an earlier run left half replaced are back."""
    restore_interrupted(spark, warehouse)
    day = job_date(as_of)
    return day, now or scheduled_refresh_time(day)


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("changed", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("cause", T.StringType()),
    ]
)


def _report(spark: SparkSession, written: list[Written], cause: str | None = None) -> DataFrame:
    """What was written; a run with a cause for falling back is degraded."""
    status = "ok" if cause is None else "degraded"
    return spark.createDataFrame([(w.table_name, w.rows, w.changed, status, cause) for w in written], REPORT_SCHEMA)


def cause_of(error: Exception) -> str:
    """The first line of an error's message, after its kind."""
    return f"{type(error).__name__}: {next(iter(str(error).strip().splitlines()), '')}"


def refresh_sales_only(
    spark: SparkSession,
    warehouse: str,
    as_of: dt.date | str | None = None,
    now: dt.datetime | None = None,
    denormalize: bool = False,
    cause: str = "sales-only refresh requested",
) -> DataFrame:
    """The fallback refresh: links from the stored table, then remap, fact, summary, marker.

    Masters are left alone, so the run is reported as degraded, with the ``cause`` for
    not refreshing them. Returns ``table_name``, ``rows``, ``changed``, ``status``, ``cause``.
    """
    as_of, now = _begin(spark, warehouse, as_of, now)
    written = [advance_stored_links(spark, warehouse)] + _sales_tail(spark, warehouse, as_of, now, denormalize)
    return _report(spark, written, cause)


def nightly_refresh(
    spark: SparkSession,
    warehouse: str,
    as_of: dt.date | str | None = None,
    now: dt.datetime | None = None,
    denormalize: bool = False,
) -> DataFrame:
    """The nightly refresh: masters, links, remap, fact, summary, marker (last).

    On any error the sales-only fallback runs, and every reported row says
    ``degraded`` and gives the cause. If the fallback fails too, so does the refresh.
    """
    as_of, now = _begin(spark, warehouse, as_of, now)
    written: list[Written] = []
    cause = None
    try:
        for step in (merge_product_master, merge_member_master, rebuild_id_links):
            written.append(step(spark, warehouse))
        written += _sales_tail(spark, warehouse, as_of, now, denormalize)
    except Exception as exc:
        log.warning("nightly refresh failed (%s); running the sales-only fallback", exc)
        done = {w.table_name for w in written} & {"jan", "member"}
        written = [w for w in written if w.table_name in done]
        written += [advance_stored_links(spark, warehouse)] + _sales_tail(spark, warehouse, as_of, now, denormalize)
        cause = cause_of(exc)
    return _report(spark, written, cause)


def ensure_tables(spark: SparkSession, warehouse: str, tables: dict[str, T.StructType]) -> DataFrame:
    """Create each absent table empty with its schema; report whether it existed and its rows."""
    out = []
    for name, schema in tables.items():
        existed = ensure_table(spark, warehouse, name, schema)
        out.append((name, existed, read_table(spark, warehouse, name, schema=schema).count()))
    return spark.createDataFrame(out, "location string, existed boolean, rows bigint")
