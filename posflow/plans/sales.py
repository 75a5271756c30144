"""Sales jobs over a folder of tables: fact, summary, window, wide table,
reports and retention.

Each job takes the Spark session and the folder holding its input tables
(``pos_lines`` and the masters and dimensions); jobs that publish a table
also take the warehouse folder to write to (a fresh one under the shared work
area by default) and return the published table as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from posflow.operators import reports, sales
from posflow.plans.common import run_date, staging
from posflow.plans.masters import remapped_sales
from posflow.sinks.tables import replace_table, write_by_day
from posflow.tables import read_table
from posflow.workspace import fresh_dir


def _warehouse(spark: SparkSession, warehouse: str | None) -> str:
    return warehouse or fresh_dir(spark, "warehouse")


def _dims(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "members": read_table(spark, root, "member_master"),
        "products": read_table(spark, root, "product_master"),
        "offices": read_table(spark, root, "offices"),
        "items": read_table(spark, root, "item_classes"),
        "makers": read_table(spark, root, "makers"),
        "brands": read_table(spark, root, "brands"),
        "soo": read_table(spark, root, "soo_classes"),
    }


def sales_fact_table(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the UTC sales fact from staging, partitioned by UTC ``purchase_date``."""
    fact = sales.build_sales(staging(spark, root))
    return write_by_day(fact, _warehouse(spark, warehouse), "transaction")


def summary_table(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Replace the 11-day JST daily summary and return it."""
    st = staging(spark, root)
    summary = sales.summary_from_staging(st, run_date(st, as_of))
    return replace_table(summary, _warehouse(spark, warehouse), "transaction_summary")


def summary_newest_first_report(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The daily summary, newest day first."""
    st = staging(spark, root)
    return sales.summary_newest_first(sales.summary_from_staging(st, run_date(st, as_of)))


def trailing_days_lines(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Staging lines of the 11 JST business days up to the run date."""
    st = staging(spark, root)
    return sales.trailing_days(st, run_date(st, as_of))


def wide_sales_table(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Build the 49-column denormalized sales table, partitioned by UTC date."""
    fact = sales.build_sales(staging(spark, root))
    wide = sales.denormalize_sales(fact, **_dims(spark, root), cluster_by="purchase_date")
    return write_by_day(wide, _warehouse(spark, warehouse), "denormalization", cluster=False)


def retained_by_instant(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    st = staging(spark, root)
    return sales.retain_by_instant(st, run_date(st, as_of))


def retained_by_date(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    st = staging(spark, root)
    return sales.retain_by_date(st, run_date(st, as_of))


def daily_sales_by_office_report(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    st = staging(spark, root)
    return reports.daily_sales_by_office(st, run_date(st, as_of))


def top_products_by_office_report(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    st = staging(spark, root)
    return reports.top_products_by_office(st, run_date(st, as_of))


def receipt_totals_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.receipt_totals(staging(spark, root))


def products_bought_together_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.products_bought_together(staging(spark, root))


def summary_as_published_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.summary_as_published(staging(spark, root))


def member_activity_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.member_activity(staging(spark, root))


def delivery_partition_stats_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.delivery_partition_stats(staging(spark, root))


def late_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_delivery_report(staging(spark, root))


def duplicate_sales_lines_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_sales_lines(staging(spark, root))


def hourly_sales_profile_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_sales_profile(staging(spark, root), read_table(spark, root, "offices"))


def sales_by_region_zone_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_by_region_zone(staging(spark, root), read_table(spark, root, "offices"))


def member_sales_by_age_band_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.member_sales_by_age_band(staging(spark, root), read_table(spark, root, "member_master"))


def unmatched_dimension_keys_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.unmatched_dimension_keys(
        staging(spark, root),
        read_table(spark, root, "member_master"),
        read_table(spark, root, "product_master"),
        read_table(spark, root, "offices"),
    )


def approx_daily_unique_members_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_daily_unique_members(staging(spark, root))


def approx_basket_value_quantiles_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_basket_value_quantiles(staging(spark, root))


def _wide_inputs(spark: SparkSession, root: str):
    d = _dims(spark, root)
    fact = sales.build_sales(staging(spark, root))
    return fact, d["products"], d["offices"], d["items"], d["makers"], d["brands"], d["soo"]


def monthly_sales_by_item_division_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_sales_by_item_division(*_wide_inputs(spark, root))


def monthly_sales_by_soo_division_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_sales_by_soo_division(*_wide_inputs(spark, root))


def sales_by_maker_brand_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_by_maker_brand(*_wide_inputs(spark, root))


def dangling_product_references_report(spark: SparkSession, root: str) -> DataFrame:
    d = _dims(spark, root)
    return reports.dangling_product_references(d["products"], d["items"], d["makers"], d["brands"], d["soo"])


def trailing_blank_product_codes_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.trailing_blank_product_codes(staging(spark, root), read_table(spark, root, "product_master"))


def member_cohort_retention_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.member_cohort_retention(remapped_sales(spark, root))


def delivery_gap_report(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    names = ("store_files", "offices", "new_codes", "pos_lines", "hand_lines")
    tables = [read_table(spark, root, name) for name in names]
    return reports.delivery_gap_report(*tables, run_date(staging(spark, root), as_of))


def master_code_hygiene_report(spark: SparkSession, root: str) -> DataFrame:
    names = ("offices", "member_master", "new_codes", "pos_lines", "hand_lines", "member_feed", "id_links")
    return reports.master_code_hygiene({name: read_table(spark, root, name) for name in names})
