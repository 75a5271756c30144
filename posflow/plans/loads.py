"""Loading landed uploads into the warehouse.

One batch of uploads (a manifest) goes through: path audit and routing,
a small-file warning, one scan per feed over all of that feed's files,
line validation, per-file error budgets, and the choice of a winner per
destination (per delivery day for sales): the newest upload by modification
time, then by upload ID. Winners replace their destination table, or only
their delivery partition for sales; rejected and superseded uploads change
nothing. A report row per upload is written to ``load_report``.

The same function serves the nightly batch and each streaming micro-batch:
given the report so far, winners are decided over every upload seen, so the
outcome does not depend on how uploads are split into batches.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posflow.feeds import FEEDS, Feed
from posflow.operators.routing import flag_small_files, route_files
from posflow.operators.validation import line_reason, typed_values
from posflow.sinks.tables import empty_deliveries, replace_deliveries, replace_table
from posflow.sources.csv_feeds import FILE_COLUMN, read_feed
from posflow.sources.landing import landed_upload_id, upload_file
from posflow.tables import read_table
from posflow.workspace import fresh_dir, remove_own

log = logging.getLogger(__name__)

REPORT_TABLE = "load_report"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("delivery_date", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("bad_lines", T.LongType()),
        T.StructField("modification_time", T.TimestampType()),
    ]
)

REPORT_COLUMNS = ["upload_id", "feed", "destination", "delivery_date", "status", "reason", "lines", "bad_lines"]


def _budget(feeds: Mapping[str, Feed]):
    out = F.lit(None).cast("bigint")
    for name, f in feeds.items():
        out = F.when(F.col("feed") == F.lit(name), F.lit(f.max_bad_rows)).otherwise(out)
    return out


def decide(report: DataFrame) -> DataFrame:
    """Mark the winner of each destination (and sales delivery day) ``applied``.

    Candidates are uploads without a rejection; the newest by modification
    time, then by upload ID, wins. The window runs over one row per upload.
    """
    slot = F.when(F.col("feed") == F.lit("transaction"), F.col("delivery_date")).otherwise(F.lit(""))
    w = Window.partitionBy("destination", "__slot", "__rejected").orderBy(F.desc("modification_time"), F.desc("upload_id"))
    cand = F.col("__rejected")
    ranked = report.withColumn("__slot", slot).withColumn(
        "__rank", F.when(~cand, F.row_number().over(w))
    )
    status = F.when(cand, F.lit("rejected")).when(F.col("__rank") == 1, F.lit("applied")).otherwise(F.lit("superseded"))
    return ranked.withColumn("status", status).drop("__slot", "__rank", "__rejected")


def _scan_feed(spark: SparkSession, root: str, feed: Feed, uploads: list[tuple[int, str]]) -> str:
    """Read, validate and stage one feed's files as typed Parquet; return the scratch folder."""
    paths = [upload_file(root, uid, path) for uid, path in uploads]
    lines = read_feed(spark, paths, feed)
    validated = lines.select(
        F.coalesce(
            landed_upload_id(F.col(FILE_COLUMN), root),
            F.raise_error(F.concat(F.lit("no upload folder in "), FILE_COLUMN)).cast("bigint"),
        ).alias("upload_id"),
        *typed_values(feed),
        line_reason(feed).alias("reason"),
    )
    scratch = fresh_dir(spark, f"landed-{feed.name}")
    validated.write.mode("overwrite").parquet(scratch)
    return scratch


def load_uploads(
    spark: SparkSession,
    manifest: DataFrame,
    landing_root: str,
    warehouse: str,
    feeds: Mapping[str, Feed] = FEEDS,
    previous: DataFrame | None = None,
) -> DataFrame:
    """Load one batch of landed uploads; return the per-upload report.

    ``manifest`` has ``upload_id``, ``path`` (relative to the upload folder),
    ``length`` and ``modification_time``. ``previous`` is the report of
    earlier batches (streaming); uploads already in it are not loaded again.
    """
    if previous is not None:
        manifest = manifest.join(previous.select("upload_id"), "upload_id", "left_anti")
    routed = route_files(manifest)
    routed = routed.withColumn(
        "reason", F.when(F.col("reason").isNull() & ~F.col("feed").isin(list(feeds)), F.lit("unknown_feed")).otherwise(F.col("reason"))
    )
    small = flag_small_files(manifest).count()
    if small:
        log.warning("%d landed uploads are at most 100 bytes; they still load", small)
    todo = routed.where(F.col("reason").isNull()).select("upload_id", "path", "feed").collect()
    by_feed: dict[str, list[tuple[int, str]]] = {}
    for r in todo:
        by_feed.setdefault(r["feed"], []).append((r["upload_id"], r["path"]))
    scratch = {name: _scan_feed(spark, landing_root, feeds[name], ups) for name, ups in by_feed.items()}
    count_schema = "upload_id bigint, n bigint, bad bigint"
    counts = spark.createDataFrame([], count_schema)
    for path in scratch.values():
        staged = spark.read.parquet(path)
        counts = counts.unionByName(
            staged.groupBy("upload_id").agg(
                F.count(F.lit(1)).alias("n"), F.count_if(F.col("reason").isNotNull()).alias("bad")
            )
        )
    ok_path = F.col("reason").isNull()
    rep = routed.join(F.broadcast(counts), "upload_id", "left").select(
        "upload_id",
        "feed",
        "destination",
        "delivery_date",
        "modification_time",
        F.when(ok_path, F.coalesce("n", F.lit(0))).alias("lines"),
        F.when(ok_path, F.coalesce("bad", F.lit(0))).alias("bad_lines"),
        F.col("reason").alias("path_reason"),
    )
    over = F.col("bad_lines") > _budget(feeds)
    rep = rep.select(
        "upload_id",
        F.when(F.col("path_reason").isNull(), F.col("feed")).alias("feed"),
        F.when(F.col("path_reason").isNull(), F.col("destination")).alias("destination"),
        "delivery_date",
        F.coalesce(F.col("path_reason"), F.when(over, F.lit("over_budget"))).alias("reason"),
        "lines",
        "bad_lines",
        "modification_time",
    ).withColumn("__rejected", F.col("reason").isNotNull())
    if previous is not None:
        rep = rep.unionByName(
            previous.select(*[c for c in REPORT_SCHEMA.fieldNames() if c != "status"]).withColumn(
                "__rejected", F.col("reason").isNotNull()
            )
        )
    decided = decide(rep).select(*REPORT_SCHEMA.fieldNames())
    scratch_report = fresh_dir(spark, "load-report")
    decided.write.mode("overwrite").parquet(scratch_report)
    decided = spark.read.schema(REPORT_SCHEMA).parquet(scratch_report)
    batch_ids = {r["upload_id"] for r in todo}
    winners = decided.where((F.col("status") == "applied")).select("upload_id", "feed", "destination", "delivery_date").collect()
    _apply(spark, warehouse, feeds, scratch, [w for w in winners if w["upload_id"] in batch_ids])
    report = replace_table(decided, warehouse, REPORT_TABLE, schema=REPORT_SCHEMA)
    for path in [*scratch.values(), scratch_report]:
        remove_own(spark, path)
    return report


def _apply(spark: SparkSession, warehouse: str, feeds: Mapping[str, Feed], scratch: dict[str, str], winners) -> None:
    """Replace destinations with their winning uploads' good lines."""
    sales_winners = []
    for w in winners:
        feed = feeds[w["feed"]]
        if feed.by_delivery:
            sales_winners.append(w)
            continue
        staged = spark.read.parquet(scratch[feed.name])
        good = staged.where((F.col("upload_id") == w["upload_id"]) & F.col("reason").isNull()).select(*feed.columns)
        replace_table(good, warehouse, w["destination"], schema=feed.typed_schema)
    if not sales_winners:
        return
    feed = feeds["transaction"]
    days = spark.createDataFrame(
        [(w["upload_id"], w["delivery_date"]) for w in sales_winners], "upload_id bigint, delivery_date string"
    )
    staged = spark.read.parquet(scratch[feed.name])
    good = staged.where(F.col("reason").isNull()).join(F.broadcast(days), "upload_id", "inner")
    rows = good.select(*feed.columns, "delivery_date")
    with_rows = {r["delivery_date"] for r in rows.select("delivery_date").distinct().collect()}
    replace_deliveries(rows, warehouse, sales_winners[0]["destination"])
    without_rows = [w["delivery_date"] for w in sales_winners if w["delivery_date"] not in with_rows]
    empty_deliveries(spark, warehouse, sales_winners[0]["destination"], feed.typed_schema, without_rows)


def load_report(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, REPORT_TABLE, schema=REPORT_SCHEMA).select(*REPORT_COLUMNS)
