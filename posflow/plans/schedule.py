"""Scheduled refreshes and their retries.

Every run, failed ones included, is recorded in the warehouse's ``run_history``
table. It is entered as running before it starts, so a run that is killed stays
unfinished there. A retry looks up the run before it and refreshes again only if
that one failed or didn't finish.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posflow.operators.runs import SCRIPT_JOBS, previous_run_status
from posflow.plans.refresh import cause_of, nightly_refresh
from posflow.sinks.tables import ensure_table, jst_wall_clock, read_existing, replace_table
from posflow.tables import RUN_HISTORY, read_table

log = logging.getLogger(__name__)

HISTORY = "run_history"
PIPELINE = "refresh"


def run_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """All recorded runs; none if there was no scheduled refresh yet."""
    ensure_table(spark, warehouse, HISTORY, RUN_HISTORY)
    return read_table(spark, warehouse, HISTORY)


def _record(spark: SparkSession, warehouse: str, run: dict) -> None:
    """Enter a run, or replace its entry."""
    statement, job = SCRIPT_JOBS
    run = {"pipeline": PIPELINE, "statement_type": statement, "job_type": job, **run}
    row = tuple(run.get(name) for name in RUN_HISTORY.fieldNames())
    others = run_history(spark, warehouse).where(F.col("run_id") != run["run_id"])
    replace_table(others.unionByName(spark.createDataFrame([row], RUN_HISTORY)).coalesce(1), warehouse, HISTORY)


def _rows_in(spark: SparkSession, warehouse: str, name: str) -> int:
    table = read_existing(spark, warehouse, name)
    return table.count() if table is not None else 0


def scheduled_refresh(
    spark: SparkSession,
    warehouse: str,
    start_time: dt.datetime | None = None,
    retry: bool = False,
    denormalize: bool = False,
) -> DataFrame:
    """Run the nightly refresh and record how it went; returns the run's entry in the history.

    start_time: UTC, by default now; the refresh's run date is the JST day of it.
    retry: refresh only if the run before this one has an error or isn't done, else
    record that it was skipped. A run fails if the refresh and its sales-only fallback
    both fail; the error is then in the history, and not raised.
    """
    start = start_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    last = run_history(spark, warehouse).agg(F.max("run_id")).first()[0] or 0
    run = {"run_id": last + 1, "start_time": start, "state": "RUNNING", "action": "refresh"}
    _record(spark, warehouse, run)
    if retry:
        status = previous_run_status(run_history(spark, warehouse), partitions=1)
        if not status.where(F.col("run_id") == run["run_id"]).first()["needs_rerun"]:
            run["action"] = "skip"
    run["state"] = "DONE"
    if run["action"] == "refresh":
        try:
            report = nightly_refresh(spark, warehouse, jst_wall_clock(start).date(), start, denormalize)
            run["degraded_by"] = report.first()["cause"]
        except Exception as error:
            log.error("refresh of %s failed: %s", start, cause_of(error))
            run |= {"state": "FAILED", "error_result": (cause_of(error),)}
    run |= {"fact_rows": _rows_in(spark, warehouse, "transaction"), "marker_rows": _rows_in(spark, warehouse, "update")}
    _record(spark, warehouse, run)
    return run_history(spark, warehouse).where(F.col("run_id") == run["run_id"])
