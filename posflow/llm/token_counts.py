"""Document token counts from flat token files that have no index.

A token file is a sequence of little-endian token ids in which a separator id
ends each document. It is read in blocks; each block's separators are found at
once, and a running count of separators over the file's blocks tells which
documents the pieces at the block edges belong to.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posflow.llm.texts import column


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark gives it, and the path in it."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))


def read_token_files(spark: SparkSession, path: str, block_bytes: int = 1 << 22, task_bytes: int = 1 << 26) -> DataFrame:
    """``file``, ``block`` (0, 1, ...) and ``content`` of the token files under ``path``.

    Files of any size are read in byte ranges, about ``task_bytes`` by each task, from a
    file system that all executors share. block_bytes: a multiple of the width of an id.
    """
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length").where("length > 0")
    total = files.agg(F.sum("length")).first()[0] or 0
    cuts = F.explode(F.expr(f"sequence(0L, (length - 1) div {block_bytes}L)")).alias("block")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, place = open_store(row["file"])
                with store.open_input_file(place) as file:
                    content = file.read_at(min(block_bytes, row["length"] - row["block"] * block_bytes), row["block"] * block_bytes)
                yield pa.RecordBatch.from_pydict({"file": [row["file"]], "block": [row["block"]], "content": [content]})

    tasks = max(spark.sparkContext.defaultParallelism, -(-total // task_bytes))
    ranges = files.select("file", "length", cuts).repartition(tasks)
    return ranges.mapInArrow(read, "file string, block long, content binary")


def count_document_tokens(blocks: DataFrame, separator: int, id_type: str = "<u2") -> DataFrame:
    """``file``, ``document`` (from 0, in file order) and ``n_tokens`` without the separator.

    blocks: ``file``, ``block`` (ascending in the file) and ``content`` (whole ids; null: empty).
    Two adjacent separators enclose an empty document; ids after the last separator
    are a document of their own, if there are any.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = []
            for content in column(batch, "content"):
                ids = np.frombuffer(content.as_buffer() if content.is_valid else b"", dtype=id_type)
                edges = np.concatenate([[-1], np.flatnonzero(ids == separator), [len(ids)]])
                lengths.append(np.diff(edges) - 1)
            offsets = np.concatenate([[0], np.cumsum(list(map(len, lengths)))]).astype(np.int32)
            pieces = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(lengths).astype(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pieces], names=["file", "block", "pieces"])

    found = blocks.select("file", F.col("block").cast("long").alias("block"), "content").mapInArrow(
        run, "file string, block long, pieces array<long>"
    )
    before = F.sum(F.size("pieces") - 1).over(
        Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = found.withColumn("before", F.coalesce(before, F.lit(0)))  # before the rows are exploded
    pieces = placed.select("file", "before", (F.size("pieces") - 1).alias("last"), F.posexplode("pieces").alias("at", "n"))
    counted = pieces.groupBy("file", (F.col("before") + F.col("at")).alias("document")).agg(
        F.sum("n").alias("n_tokens"), F.max(F.col("at") < F.col("last")).alias("ended")
    )
    return counted.where("ended or n_tokens > 0").drop("ended")
