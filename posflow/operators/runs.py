"""Run-history decisions: does a refresh need to be run again?

A run history has one row per job run: ``run_id``, ``pipeline``,
``start_time``, ``statement_type``, ``job_type``, ``state`` and
``error_result`` (a struct with ``reason``). The newest run of a pipeline is
the retry job itself, so the decision looks at the run before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posflow.workspace import cut_lineage

SCRIPT_JOBS = ("SCRIPT", "QUERY")


def _failed(run: Column) -> Column:
    return run["error_result"]["reason"].isNotNull() | (run["state"] != F.lit("DONE"))


def script_runs(runs: DataFrame) -> DataFrame:
    statement, job = SCRIPT_JOBS
    return runs.where((F.col("statement_type") == statement) & (F.col("job_type") == job))


def previous_run_status(runs: DataFrame, partitions: int | None = None) -> DataFrame:
    return _run_status(runs, partitions).drop("start_time")


def _run_status(runs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per run: the previous run of the same pipeline, and whether a rerun is needed.

    The previous run has the greatest ``(start_time, run_id)`` below the run's
    own. A rerun is needed when it has an error or did not finish (state
    other than ``DONE``); a pipeline's first run needs none. Of several entries of
    one run the one with the latest start counts; of those, a failed one, then the
    one with the greatest pipeline.

    Runs are range-partitioned on ``(pipeline, start_time, run_id)``, so a
    pipeline with most of the history is split over many tasks by time. The
    lag is taken within each range partition; the first run of a pipeline in
    a partition takes its predecessor from the last run of the nearest
    earlier non-empty partition (one small row per partition). Runs without
    a pipeline form one pipeline of their own; a missing start time sorts first.
    """
    entry = F.struct("start_time", _failed(F.struct("state", "error_result")).alias("__failed"), "pipeline")
    r = script_runs(runs).groupBy("run_id").agg(F.max(entry).alias("entry")).select("run_id", "entry.*")
    n = partitions or int(r.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(
        r.repartitionByRange(n, "pipeline", "start_time", "run_id").withColumn("__pid", F.spark_partition_id())
    )
    w = Window.partitionBy("__pid", "pipeline").orderBy("start_time", "run_id")
    local = ranged.withColumn("__prev", F.lag(F.struct("run_id", "__failed")).over(w))
    order = F.struct("pipeline", "start_time", "run_id")
    tails = ranged.groupBy("__pid").agg(
        F.max_by(F.struct("pipeline", "run_id", "__failed"), order).alias("__tail")
    ).collect()
    carry, last = [], None
    for row in sorted(tails, key=lambda t: t["__pid"]):
        if last is not None:
            carry.append((row["__pid"], True, last["pipeline"], last["run_id"], last["__failed"]))
        last = row["__tail"]
    types = {f.name: f.dataType.simpleString() for f in r.schema.fields}
    schema = f"__pid int, __c_has boolean, __c_pipeline {types['pipeline']}, __c_run_id {types['run_id']}, __c_failed boolean"
    carried = F.broadcast(r.sparkSession.createDataFrame(carry, schema))
    joined = local.join(carried, "__pid", "left")
    from_carry = F.col("__prev").isNull() & F.col("__c_has") & F.col("__c_pipeline").eqNullSafe(F.col("pipeline"))
    prev_id = F.coalesce(F.col("__prev")["run_id"], F.when(from_carry, F.col("__c_run_id")))
    prev_failed = F.coalesce(F.col("__prev")["__failed"], F.when(from_carry, F.col("__c_failed")), F.lit(False))
    return joined.select(
        "run_id", "pipeline", "start_time", prev_id.alias("previous_run_id"), prev_failed.alias("needs_rerun")
    )


def rerun_decisions(runs: DataFrame) -> DataFrame:
    """Per pipeline, taken at its newest run: whether the refresh must run again.

    The newest run per pipeline is picked with a grouped ``max_by`` over the
    per-run status (partial aggregation, safe for a pipeline with most of the
    history); exact ties go to the copy with the greater previous run.
    """
    status = _run_status(runs)
    newest = status.groupBy("pipeline").agg(
        F.max_by(
            F.struct("run_id", "previous_run_id", "needs_rerun"), F.struct("start_time", "run_id", "previous_run_id")
        ).alias("r")
    )
    return newest.select(
        "pipeline",
        F.col("r.run_id").alias("latest_run_id"),
        F.col("r.previous_run_id").alias("previous_run_id"),
        F.col("r.needs_rerun").alias("needs_rerun"),
        F.when(F.col("r.needs_rerun"), F.lit("rerun")).otherwise(F.lit("skip")).alias("action"),
    )
