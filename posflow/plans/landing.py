"""Landing-folder queries over a manifest of uploads and the landed feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posflow.feeds import FEEDS
from posflow.operators import routing, validation
from posflow.tables import read_table

# Which landed-line table holds which feed.
FEED_LINE_TABLES = {"jan": "product_feed", "member": "member_feed", "old_new_id": "id_links"}


def routed_uploads(spark: SparkSession, root: str) -> DataFrame:
    routed = routing.route_files(read_table(spark, root, "feed_files"))
    return routed.select("upload_id", "feed", "delivery_date", "destination", "reason")


def audited_paths(spark: SparkSession, root: str) -> DataFrame:
    return routing.audit_file_paths(read_table(spark, root, "feed_files"))


def small_uploads(spark: SparkSession, root: str) -> DataFrame:
    return routing.flag_small_files(read_table(spark, root, "feed_files"))


def validated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line of the three line tables with its feed and reason."""
    out = None
    for feed, table in FEED_LINE_TABLES.items():
        lines = validation.validate_rows(read_table(spark, root, table), FEEDS[feed])
        part = lines.select(F.lit(feed).alias("feed"), "upload_id", "line_no", "reason")
        out = part if out is None else out.unionByName(part)
    return out


def upload_budgets(spark: SparkSession, root: str) -> DataFrame:
    """Per upload: lines, bad lines, and whether it stays within its feed's budget."""
    report = validation.error_budget_report(
        validated_lines(spark, root), "upload_id", validation.feed_budgets(FEEDS)
    )
    return report.select("upload_id", "feed", "lines", "bad_lines", "accepted")
