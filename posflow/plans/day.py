"""A whole day of the warehouse in one restartable job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from posflow.feeds import FEEDS
from posflow.plans.loads import REPORT_SCHEMA, REPORT_TABLE, load_uploads
from posflow.plans.maintenance import daily_backup
from posflow.plans.refresh import nightly_refresh
from posflow.sinks.tables import ensure_table, restore_interrupted, table_exists
from posflow.sources.landing import list_landed
from posflow.tables import CATALOG, read_table

STAGING = ("jan_source", "member_source", "old_new_id_source", "transaction_source")


def warehouse_day(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    backup: str,
    as_of: dt.date | str | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Load everything that landed, refresh, and back up; returns ``table_name``, ``status`` and ``rows`` of the backups.

    The warehouse may be empty at first. A file that is rejected changes no table, and a
    feed without a good file leaves its table as it was. Started again after a stop, the
    job loads only uploads that its load report doesn't have yet.
    """
    restore_interrupted(spark, warehouse)
    for name in (*STAGING, *(f.destination for f in FEEDS.values() if f.destination not in STAGING)):
        ensure_table(spark, warehouse, name, CATALOG[name][0])
    loaded = read_table(spark, warehouse, REPORT_TABLE, schema=REPORT_SCHEMA) if table_exists(spark, warehouse, REPORT_TABLE) else None
    load_uploads(spark, list_landed(spark, landing), landing, warehouse, previous=loaded)
    nightly_refresh(spark, warehouse, as_of, now)
    return daily_backup(spark, warehouse, backup)
