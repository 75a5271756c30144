"""Run-date defaults and input access shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posflow.functions.timecols import JST_OFFSET_HOURS, date_text, to_date_value
from posflow.tables import read_table

# The nightly refresh is scheduled at 22:00 UTC, which is 07:00 JST on the run date.
REFRESH_HOUR_UTC = 22


def staging(spark: SparkSession, root: str, name: str = "pos_lines") -> DataFrame:
    return read_table(spark, root, name)


def today_jst() -> dt.date:
    """The current date in Japan, where every job's run date is counted."""
    return (dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=JST_OFFSET_HOURS)).date()


def job_date(as_of: dt.date | str | None = None) -> dt.date:
    """The run date of a job that changes a warehouse: ``as_of`` when given, else today.

    It never follows the data, so a file with a wrong date in its name can't delete history.
    """
    return to_date_value(as_of) if as_of is not None else today_jst()


def run_date(staging_df: DataFrame, as_of: dt.date | str | None = None) -> dt.date:
    """The run date of a report over a snapshot: ``as_of`` when given, else its newest delivery up to today.

    Only one aggregate value reaches the driver.
    """
    if as_of is not None:
        return to_date_value(as_of)
    due = staging_df.where(F.col("delivery_date") <= date_text(today_jst()))
    newest = due.agg(F.max("delivery_date").alias("d")).collect()[0]["d"]
    if newest is None:
        raise ValueError("staging has no deliveries; pass as_of")
    return dt.datetime.strptime(newest, "%Y%m%d").date()


def scheduled_refresh_time(as_of: dt.date) -> dt.datetime:
    """UTC time of the scheduled refresh for a JST run date (22:00 UTC the day before)."""
    prev = as_of - dt.timedelta(days=1)
    return dt.datetime(prev.year, prev.month, prev.day, REFRESH_HOUR_UTC)
