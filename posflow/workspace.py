"""Shared work area and file-system helpers.

Scratch copies, fresh warehouses and reliable checkpoints live under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never on a
machine-local disk. Only a local-mode session without that setting gets a
temporary folder of its own.
"""

from __future__ import annotations

import datetime as dt
import gc
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_WORK_SUBDIR = "posflow-work"
RELEASE_SECONDS = 1.2


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the session names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the
    context). A local-mode session with neither gets a fresh temporary
    folder, which is then also set as its checkpoint directory; on a cluster
    the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # setCheckpointDir appends a per-application folder; keep using it.
            root = current
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for scratch tables")
        root = tempfile.mkdtemp(prefix="posflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the work area."""
    return f"{checkpoint_root(spark)}/{_WORK_SUBDIR}/{label}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def modified(spark: SparkSession, path: str) -> dt.datetime:
    """When a file was last changed."""
    fs, jpath = _fs_path(spark, path)
    return dt.datetime.fromtimestamp(fs.getFileStatus(jpath).getModificationTime() / 1000, dt.timezone.utc)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; ``target`` must not exist yet."""
    fs, jpath = _fs_path(spark, source)
    if exists(spark, target) or not fs.rename(jpath, _fs_path(spark, target)[1]):
        raise OSError(f"can't move {source} to {target}")


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    fs, jpath = _fs_path(spark, path)
    return [x.getPath().getName() for x in fs.listStatus(jpath)] if fs.exists(jpath) else []


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that this run created under the work area."""
    if f"/{_WORK_SUBDIR}/" not in path:
        raise ValueError(f"refusing to delete {path}: not a scratch folder of this package")
    fs, jpath = _fs_path(spark, path)
    fs.delete(jpath, True)


def free_finished(spark: SparkSession, wait: bool = False) -> None:
    """Let executors delete the shuffle files and checkpoints that no result needs any more.

    Spark does so once the driver has collected the objects that stand for them,
    which it only does when its memory gets short. Until then a chain of
    large steps keeps the files of all of them on disk.

    wait: also free what was finished just now. Python's references to it are released
    within about a second, and it takes two collections.
    """
    gc.collect()
    if wait:
        time.sleep(RELEASE_SECONDS)
        spark.sparkContext._jvm.System.gc()
        time.sleep(RELEASE_SECONDS)
    spark.sparkContext._jvm.System.gc()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder.

    Used by iterative jobs so that a lost executor recomputes from the last
    checkpoint rather than from the start of the iteration.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
