"""Remove word passages that already stand in an earlier document.

Every window of consecutive words has a Rabin-Karp hash, counted in Spark; the
windows found in an earlier document merge into the stretches to remove. So that
not every window of the corpus is shuffled, a first pass counts one sample for
each stretch of windows: the least hash among a window's short word sequences.
Equal windows have equal samples, so a window whose sample is unique can't repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posflow.llm.sharing import NO_ID, no_nulls
from posflow.llm.texts import (
    Block,
    Words,
    blocks,
    column,
    hash_ranges,
    row_of,
    sliding,
    split_words,
    window_hashes,
)

SAMPLE_WORDS = 5


def _windows(block: Block, size: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words, and of every window within a row: its first word, its hash and its sample."""
    words = split_words(block)
    hashes = hash_ranges(block.data, words.start, words.end)
    own = window_hashes(hashes, size)
    short = min(SAMPLE_WORDS, size)
    samples = sliding(window_hashes(hashes, short), size - short + 1)
    at = np.flatnonzero(np.arange(len(own)) + size <= np.repeat(words.rows[1:], np.diff(words.rows))[: len(own)])
    return words, at, own[at].view(np.int64), samples[at].view(np.int64)


def _by_document(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each row."""
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return rows[new], values[new]


def _member(block: Block, rows: np.ndarray, values: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value is in the list of its row."""
    out = np.zeros(len(values), dtype=bool)
    bounds = np.searchsorted(rows, np.arange(block.rows + 1))
    for row, own in enumerate(lists.slice(block.first, block.rows)):
        if own.is_valid and bounds[row] < bounds[row + 1]:
            part = slice(bounds[row], bounds[row + 1])
            out[part] = np.isin(values[part], own.values.to_numpy())
    return out


def _emit(find: Callable) -> Callable:
    """A task that returns (doc, value) for what ``find`` finds in each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0)
            for block in blocks(column(batch, "text")):
                rows, values = _by_document(*find(batch, block))
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(rows + block.first)), pa.array(values)], names=["doc", "value"]
                )

    return run


def remove_repeated_windows(docs: DataFrame, size: int = 13, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``id_column``, ``n_words``, ``n_removed`` and ``kept`` (the words that stay, joined by blanks).

    A word goes if a window of ``size`` words over it also starts in a document with a
    smaller id. Windows are those of the input. A null or empty text has no words. Rows
    without an id are returned whole, and rows that share an id count as one document.
    """
    rows = docs.select(F.coalesce(id_column, F.lit(NO_ID)).alias("doc"), F.col(text).alias("text"))
    schema = no_nulls(doc="long", value="long")

    def samples(_: pa.RecordBatch, block: Block) -> tuple[np.ndarray, np.ndarray]:
        words, at, _, found = _windows(block, size)
        return row_of(words.rows)[at], found

    def repeated(batch: pa.RecordBatch, block: Block) -> tuple[np.ndarray, np.ndarray]:
        words, at, own, found = _windows(block, size)
        of = row_of(words.rows)[at]
        hit = _member(block, of, found, column(batch, "found"))
        return of[hit], own[hit]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(column(batch, "text")):
                words, at, own, _ = _windows(block, size)
                of = row_of(words.rows)
                first = at[_member(block, of[at], own, column(batch, "found"))]
                cover = np.zeros(len(of) + size + 1, dtype=np.int32)
                np.add.at(cover, first, 1)
                np.add.at(cover, first + size, -1)
                kept = np.cumsum(cover)[: len(of)] == 0
                n_words = np.diff(words.rows)
                n_kept = np.bincount(of[kept], minlength=block.rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, block.rows),
                        pa.array(n_words),
                        pa.array(n_words - n_kept),
                        _joined(block, words, of, kept),
                    ],
                    names=["doc", "n_words", "n_removed", "kept"],
                )

    known = rows.where(F.col("doc") != NO_ID)
    sampled = known.mapInArrow(_emit(samples), schema).repartition("value")
    shared = sampled.groupBy("value").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last").select("value")
    worth = _lists(sampled.join(shared, "value"))
    texts = rows.join(worth.hint("shuffle_hash"), "doc", "left").where("found is not null")
    windows = texts.mapInArrow(_emit(repeated), schema).repartition("value")
    first = windows.groupBy("value").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    later = _lists(windows.join(first.drop("last"), "value").where("doc > first"))
    return rows.join(later.hint("shuffle_hash"), "doc", "left").mapInArrow(
        cut, "doc long, n_words long, n_removed long, kept string"
    ).withColumn("doc", F.nullif("doc", F.lit(NO_ID))).withColumnRenamed("doc", id_column)


def _lists(found: DataFrame) -> DataFrame:
    """The values of each document; no more than it has words."""
    return found.groupBy("doc").agg(F.collect_list("value").alias("found"))


def _joined(block: Block, words: Words, of: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each row, joined by one blank."""
    start, end, of = words.start[kept], words.end[kept], of[kept]
    data = np.append(block.data, np.uint8(0))
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[start] += 1
    edges[end] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    blank = end[:-1][of[:-1] == of[1:]]
    inside[blank], data[blank] = True, 0x20
    lengths = np.concatenate([[0], np.cumsum(inside)])[block.offsets]
    return pa.StringArray.from_buffers(
        block.rows, pa.py_buffer(lengths.astype(np.int32)), pa.py_buffer(data[inside].tobytes())
    )


def deduplicated_words(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document of ``root`` without the 13-word windows of earlier documents."""
    found = remove_repeated_windows(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
