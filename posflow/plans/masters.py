"""Master and member-ID link queries over a folder of tables.

Staging inputs are the landed feed lines (``product_feed``, ``member_feed``,
``id_links``) from all uploads; only their good lines are staged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from posflow.operators import identity, masters, reports, sales
from posflow.plans.common import staging
from posflow.tables import read_table


def _products(spark: SparkSession, root: str) -> DataFrame:
    return masters.staged_products(read_table(spark, root, "product_feed"))


def _members(spark: SparkSession, root: str) -> DataFrame:
    return masters.staged_members(read_table(spark, root, "member_feed"))


def deduped_products(spark: SparkSession, root: str) -> DataFrame:
    """One whole staged product row per code."""
    return masters.dedupe_products(_products(spark, root))


def deduped_members(spark: SparkSession, root: str) -> DataFrame:
    """One whole staged member row per code (integer dates)."""
    return masters.dedupe_members(_members(spark, root))


def parsed_admission_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each good member line's admission date as a DATE (invalid gives NULL)."""
    lines = masters.good_rows(read_table(spark, root, "member_feed"), masters.FEEDS["member"], keep=("upload_id", "line_no"))
    return masters.parse_admission_date(lines).select("upload_id", "line_no", "member_code", "admission_date")


def merged_products(spark: SparkSession, root: str) -> DataFrame:
    """The product master after merging the deduplicated staging (not written)."""
    return masters.upsert_products(read_table(spark, root, "product_master"), deduped_products(spark, root))


def merged_members(spark: SparkSession, root: str) -> DataFrame:
    """The member master after merging the deduplicated, date-parsed staging (not written)."""
    source = masters.parse_admission_date(deduped_members(spark, root))
    return masters.upsert_members(read_table(spark, root, "member_master"), source)


def product_merge_changes(spark: SparkSession, root: str) -> DataFrame:
    return masters.product_change_report(deduped_products(spark, root), read_table(spark, root, "product_master"))


def member_merge_changes(spark: SparkSession, root: str) -> DataFrame:
    source = masters.parse_admission_date(deduped_members(spark, root))
    return masters.member_change_report(source, read_table(spark, root, "member_master"))


def conflicting_product_keys(spark: SparkSession, root: str) -> DataFrame:
    lines = masters.good_rows(read_table(spark, root, "product_feed"), masters.FEEDS["jan"], keep=("upload_id",))
    return masters.conflicting_feed_keys(lines)


def _links(spark: SparkSession, root: str) -> DataFrame:
    return identity.staged_links(read_table(spark, root, "id_links"))


def distinct_links(spark: SparkSession, root: str) -> DataFrame:
    return identity.distinct_id_links(_links(spark, root))


def greatest_links(spark: SparkSession, root: str) -> DataFrame:
    return identity.keep_greatest_new_id(distinct_links(spark, root))


def advanced_links(spark: SparkSession, root: str) -> DataFrame:
    """The stored link table: distinct, greatest new ID, one hop forward."""
    return identity.advance_id_links(greatest_links(spark, root))


def remapped_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales staging with reissued members replaced (not written)."""
    return identity.remap_members(staging(spark, root), advanced_links(spark, root))


def ambiguous_link_matches(spark: SparkSession, root: str) -> DataFrame:
    return identity.ambiguous_matches(greatest_links(spark, root), staging(spark, root))


def link_closure(spark: SparkSession, root: str) -> DataFrame:
    return identity.id_link_closure(greatest_links(spark, root))


def remap_changes(spark: SparkSession, root: str) -> DataFrame:
    return identity.remap_change_report(staging(spark, root), advanced_links(spark, root))


def retired_master_ids(spark: SparkSession, root: str) -> DataFrame:
    return identity.retired_ids_in_master(read_table(spark, root, "member_master"), advanced_links(spark, root))


def daily_totals_after_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile per JST day the staging with the fact rebuilt from the remapped staging."""
    st = staging(spark, root)
    fact = sales.build_sales(identity.remap_members(st, advanced_links(spark, root)))
    return reports.daily_totals_check(st, fact)


def second_run_member_moves(spark: SparkSession, root: str) -> DataFrame:
    """Members one more nightly run would move again (the remap is not idempotent)."""
    return identity.second_run_moves(staging(spark, root), advanced_links(spark, root))
