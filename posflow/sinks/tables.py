"""Table sinks: replace, per-delivery replace, by-day rebuild, ensure,
freshness marker and backup.

Parquet tables have no transactional MERGE, UPDATE or DELETE, so every
row-level change rewrites a table. The new version is written beside the table,
in the place of the version before last, and changes places with the table once
it is complete. A failed write therefore leaves the table as it was, a job may
read the table that it replaces, and the previous version stays at
``<root>/_previous/<name>.parquet``. Jobs assume a single writer per table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posflow.functions.timecols import JST_OFFSET_HOURS
from posflow.tables import CATALOG, REFRESH_LOG, partition_column, read_table, table_path
from posflow.workspace import exists, free_finished, fresh_dir, move, names_in, remove_own

PREVIOUS = "_previous"
_ASIDE = ".aside"
# A task whose rows aren't grouped by partition keeps so many files open before it sorts the rest.
OPEN_FILES = 100
# Rows aren't shuffled before a partitioned write if it makes at most so many files a partition without that.
FILES_A_PARTITION = 2
# Jobs that each write one small partition run so many at a time.
JOBS_AT_ONCE = 16


def clustered(df: DataFrame, partition_by: str) -> DataFrame:
    """Group rows by partition value before a partitioned write, unless they already are.

    Each task writes a file for every value it holds. Where that makes few files and
    all cores have a task, as for a large table that grew day by day, rows stay where they are. Else a ``rebalance`` hint shuffles by the partition column and lets adaptive
    execution coalesce small partitions and split skewed ones into
    advisory-sized pieces, so a day holding a large share of the rows is
    written by several tasks and a small day by one, instead of every task
    writing a small file into every day.
    """
    held = df.select(F.spark_partition_id().alias("task"), F.col(partition_by).alias("value")).distinct()
    found = held.agg(F.count("*").alias("files"), F.count_distinct("value").alias("values"), F.count_distinct("task").alias("tasks")).first()
    if found["files"] <= FILES_A_PARTITION * found["values"] and found["tasks"] >= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.hint("rebalance", partition_by)


@contextmanager
def _several_files_at_once(spark: SparkSession, wanted: bool) -> Iterator[None]:
    """Partitioned writes keep several files open instead of sorting each task's rows, which could spill to disk.

    Not wanted for shuffled rows: their tasks are small, and sorting them is faster.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_FILES if wanted else before)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_files(df: DataFrame, path: str, partition_by: str | None = None, cluster: bool = True) -> None:
    """Write a table's files over those in ``path``."""
    rows = clustered(df, partition_by) if partition_by and cluster else df
    writer = rows.write.mode("overwrite").option("compression", "zstd")
    if not partition_by:
        writer.parquet(path)
        return
    with _several_files_at_once(df.sparkSession, rows is df):
        writer.partitionBy(partition_by).parquet(path)


def replace_table(
    df: DataFrame,
    root: str,
    name: str,
    partition_by: str | None = None,
    schema: T.StructType | None = None,
    cluster: bool = True,
) -> DataFrame:
    """Create or wholly replace table ``name`` with ``df``; return the table as read back.

    ``df`` may read the table itself. If it can't be written, the table stays as
    it was. ``cluster=False`` writes each task's rows as they are, without a
    shuffle, for inputs whose tasks already hold only a few partition values: rows
    read from a table with the same partitions, or clustered before a join.
    """
    spark = df.sparkSession
    part = partition_by if partition_by is not None else partition_column(name)
    restore_interrupted(spark, root)
    write_files(df, table_path(f"{root}/{PREVIOUS}", name), part, cluster)
    if part:
        free_finished(spark)
    _change_places(spark, root, name)
    return read_table(spark, root, name, schema=schema if schema is not None else _schema_of(name, df))


def _change_places(spark: SparkSession, root: str, name: str) -> None:
    """Make the version just written the table, and the table the previous version."""
    table, written = table_path(root, name), table_path(f"{root}/{PREVIOUS}", name)
    if not exists(spark, table):
        move(spark, written, table)
        return
    move(spark, table, written + _ASIDE)
    try:
        move(spark, written, table)
    except Exception:
        move(spark, written + _ASIDE, table)
        raise
    move(spark, written + _ASIDE, written)


def restore_interrupted(spark: SparkSession, root: str) -> None:
    """Bring back tables that a run was replacing when it stopped.

    A table stopped between two renames gets its old version back; if the new one
    was already in place, the old one becomes the previous version. Jobs call this
    before they read what they are about to replace.
    """
    for found in names_in(spark, f"{root}/{PREVIOUS}"):
        if found.endswith(_ASIDE):
            name = found.removesuffix(_ASIDE)
            table, previous = f"{root}/{name}", f"{root}/{PREVIOUS}/{name}"
            move(spark, f"{root}/{PREVIOUS}/{found}", previous if exists(spark, table) else table)


def _schema_of(name: str, df: DataFrame) -> T.StructType:
    if name in CATALOG:
        return CATALOG[name][0]
    return df.schema


def replace_delivery(
    df: DataFrame,
    root: str,
    name: str,
    delivery_date: str,
    column: str = "delivery_date",
    reads_target: bool = False,
) -> None:
    """Replace one delivery partition of a staging table with ``df``'s rows.

    The partition is named by the delivered file's date, not by row content;
    an empty ``df`` leaves the partition empty. Other partitions are untouched.
    """
    spark = df.sparkSession
    rows = df.drop(column) if column in df.columns else df
    part_dir = f"{table_path(root, name)}/{column}={delivery_date}"
    if reads_target:
        scratch = fresh_dir(spark, f"delivery-{name}-{delivery_date}")
        rows.write.mode("overwrite").parquet(scratch)
        rows = spark.read.schema(rows.schema).parquet(scratch).select(*rows.columns)
        rows.write.mode("overwrite").parquet(part_dir)
        remove_own(spark, scratch)
    else:
        rows.write.mode("overwrite").parquet(part_dir)


def replace_deliveries(df: DataFrame, root: str, name: str, column: str = "delivery_date") -> None:
    """Replace every delivery partition that ``df`` has rows for, in one job.

    Dynamic partition overwrite touches only the partitions present in
    ``df``.
    """
    rows = clustered(df, column)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with _several_files_at_once(df.sparkSession, rows is df):
        writer.partitionBy(column).parquet(table_path(root, name))


def empty_deliveries(
    spark: SparkSession, root: str, name: str, schema: T.StructType, delivery_dates: Sequence[str], column: str = "delivery_date"
) -> None:
    """Leave these delivery partitions of a staging table without rows.

    Only partitions that the table has are rewritten, several at a time. A table
    without partitions gets one, so that it can be read.
    """
    held = {x for x in names_in(spark, table_path(root, name)) if x.startswith(f"{column}=")}
    filled = [d for d in delivery_dates if f"{column}={d}" in held] if held else delivery_dates[:1]
    nothing = spark.createDataFrame([], schema)
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        list(pool.map(lambda d: replace_delivery(nothing, root, name, d, column), filled))


def write_by_day(
    df: DataFrame,
    root: str,
    name: str,
    column: str = "purchase_date",
    cluster: bool = True,
) -> DataFrame:
    """Rebuild a table partitioned by a date column; return it as read back."""
    return replace_table(df, root, name, partition_by=column, cluster=cluster)


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return exists(spark, table_path(root, name))


def ensure_table(spark: SparkSession, root: str, name: str, schema: T.StructType) -> bool:
    """Create an empty typed table when absent; return whether it existed.

    An existing table, rows and all, is left as it is.
    """
    restore_interrupted(spark, root)
    if table_exists(spark, root, name):
        return True
    spark.createDataFrame([], schema).write.mode("ignore").parquet(table_path(root, name))
    return False


def jst_wall_clock(now: dt.datetime) -> dt.datetime:
    """A UTC instant as JST wall-clock time (no zone)."""
    if now.tzinfo is not None:
        now = now.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return now + dt.timedelta(hours=JST_OFFSET_HOURS)


def append_refresh_marker(spark: SparkSession, root: str, now: dt.datetime, name: str = "update") -> DataFrame:
    """Append the refresh time (JST wall clock) to the freshness log.

    A missing log is first seeded with one row of the same time, so the first
    call leaves two rows. Returns the log as read back.
    """
    value = jst_wall_clock(now)
    row = spark.createDataFrame([(value,)], REFRESH_LOG)
    path = table_path(root, name)
    if not table_exists(spark, root, name):
        row.write.mode("ignore").parquet(path)
    row.write.mode("append").parquet(path)
    return read_table(spark, root, name, schema=REFRESH_LOG)


def read_existing(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The table when it exists, else None; a table that can't be read is an error."""
    return read_table(spark, root, name) if table_exists(spark, root, name) else None


def backup_tables(
    spark: SparkSession, source_root: str, backup_root: str, names: Sequence[str]
) -> DataFrame:
    """Copy each named table over its backup; skip (and keep the old backup of) missing ones.

    Each copy is a parallel read and write that keeps the table's
    partitioning. Returns ``table_name``, ``status`` and ``rows`` per name.
    """
    report = []
    for name in names:
        src = read_existing(spark, source_root, name)
        if src is None:
            report.append((name, "skipped", None))
            continue
        part = partition_column(name)
        copied = replace_table(src, backup_root, name, partition_by=part, schema=src.schema, cluster=False)
        report.append((name, "copied", copied.count()))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("rows", T.LongType()),
        ]
    )
    return spark.createDataFrame(report, schema)
