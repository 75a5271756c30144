"""Retention, redelivery and backup jobs on a warehouse folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from posflow.operators import sales
from posflow.plans.common import job_date
from posflow.sinks.tables import backup_tables, replace_delivery, replace_table, restore_interrupted
from posflow.tables import PUBLISHED_TABLES, read_table


def _begin(spark: SparkSession, warehouse: str, as_of) -> dt.date:
    """The purge's run date, once tables that an earlier run left half replaced are back."""
    restore_interrupted(spark, warehouse)
    return job_date(as_of)


def purge_staging_by_instant(
    spark: SparkSession, warehouse: str, as_of: dt.date | str | None = None, months: int = 27
) -> DataFrame:
    """Monthly purge: rewrite the sales staging without lines before the UTC cutoff.

    The fact follows at its next rebuild. Applying it twice changes nothing.
    """
    day = _begin(spark, warehouse, as_of)
    kept = sales.retain_by_instant(read_table(spark, warehouse, "transaction_source"), day, months)
    return replace_table(kept, warehouse, "transaction_source", cluster=False)


def purge_staging_by_date(
    spark: SparkSession, warehouse: str, as_of: dt.date | str | None = None, months: int = 26
) -> DataFrame:
    """Rewrite the sales staging keeping JST dates on or after the first of the month ``months`` back."""
    day = _begin(spark, warehouse, as_of)
    kept = sales.retain_by_date(read_table(spark, warehouse, "transaction_source"), day, months)
    return replace_table(kept, warehouse, "transaction_source", cluster=False)


def purge_fact_by_date(
    spark: SparkSession, warehouse: str, as_of: dt.date | str | None = None, months: int = 26
) -> DataFrame:
    """Rewrite the day-partitioned fact without the days before the cutoff.

    The filter is on the partition column, so only retained days are read.
    """
    day = _begin(spark, warehouse, as_of)
    kept = sales.retain_fact_by_date(read_table(spark, warehouse, "transaction"), day, months)
    return replace_table(kept, warehouse, "transaction", cluster=False)


def redeliver(spark: SparkSession, warehouse: str, rows: DataFrame, delivery_date: str, reads_target: bool = False) -> DataFrame:
    """Replace one delivery partition of the staging with a redelivered file's rows."""
    replace_delivery(rows, warehouse, "transaction_source", delivery_date, reads_target=reads_target)
    return read_table(spark, warehouse, "transaction_source")


def daily_backup(
    spark: SparkSession, warehouse: str, backup_root: str, names: Sequence[str] = PUBLISHED_TABLES
) -> DataFrame:
    """Full copy of the published tables into the backup folder, skipping missing ones."""
    return backup_tables(spark, warehouse, backup_root, names)
