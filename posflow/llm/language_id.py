"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A three-letter sequence is
the product of its letters' vectors, each rotated by its position; a text is the
sum of its sequences, and a language the sum of its texts. A new text gets the
language whose profile has the greatest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posflow.llm.texts import NOT_LETTER, Block, blocks, column

DIMENSIONS = 512
SYMBOLS = 48
UNDETERMINED = "und"
_SCALE = 1 << 24

# 0: no letter; 1 to 26: a to z in either case; 27 on: the bytes of other characters.
_SYMBOL = np.zeros(256, dtype=np.int32)
_SYMBOL[0x61:0x7B] = _SYMBOL[0x41:0x5B] = np.arange(1, 27)
_SYMBOL[0x80:] = 27 + np.arange(128) % (SYMBOLS - 27)


class Profiles(NamedTuple):
    """Languages, and a unit vector for each."""

    languages: list[str]
    vectors: np.ndarray


def _sequence_vectors() -> np.ndarray:
    """The vector of every three-letter sequence, one row for each."""
    letters = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), size=(SYMBOLS, DIMENSIONS))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    return (first[:, None, None] * second[None, :, None] * letters[None, None]).reshape(-1, DIMENSIONS)


def _text_vectors(block: Block, table: np.ndarray) -> np.ndarray:
    """A unit vector for each row of the block; zero where there is no sequence with a letter in its middle."""
    symbols = np.zeros(len(block.data) + 2, dtype=np.int32)
    symbols[1:-1] = _SYMBOL[block.data]
    out = np.zeros((block.rows, DIMENSIONS), dtype=np.float32)
    for row, (low, high) in enumerate(zip(block.offsets[:-1], block.offsets[1:], strict=True)):
        own = symbols[low : high + 2].copy()
        own[[0, -1]] = 0
        middle = own[1:-1]
        found = (own[:-2] * SYMBOLS + middle) * SYMBOLS + own[2:]
        counts = np.bincount(found[middle > 0])
        present = np.flatnonzero(counts)
        for at in range(0, len(present), 4096):
            part = present[at : at + 4096]
            out[row] += counts[part].astype(np.float32) @ table[part].astype(np.float32)
    norm = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, norm, out=out, where=norm > 0)


def _has_letter(block: Block) -> np.ndarray:
    """Whether each row has a letter of any script."""
    letters = np.concatenate([[0], np.cumsum(~NOT_LETTER[block.data] & (block.data < 0x80))])
    found = np.diff(letters[block.offsets]) > 0
    for row in np.flatnonzero(~found):
        text = block.data[block.offsets[row] : block.offsets[row + 1]].tobytes().decode("utf-8", "replace")
        found[row] = any(map(str.isalpha, text))
    return found


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang") -> Profiles:
    """Profiles from all rows of ``docs`` that have a language and a text.

    Each task sums its texts by language; only one vector a language reaches the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, sums = _sequence_vectors(), {}
        for batch in batches:
            languages = np.array(column(batch, "lang").to_pylist(), dtype=object)
            for block in blocks(column(batch, "text")):
                vectors = _text_vectors(block, table)
                own = languages[block.first : block.first + block.rows]
                for name in set(own):
                    sums[name] = sums.get(name, 0) + np.rint(vectors[own == name] * _SCALE).astype(np.int64).sum(axis=0)
        for name, total in sums.items():
            yield pa.RecordBatch.from_pydict(
                {"lang": [name] * DIMENSIONS, "at": np.arange(DIMENSIONS, dtype=np.int32), "total": total}
            )

    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sums = rows.mapInArrow(run, "lang string, at int, total long").groupBy("lang", "at").agg(F.sum("total").alias("total"))
    by_language: dict[str, np.ndarray] = {}
    for name, at, total in sums.collect():
        by_language.setdefault(name, np.zeros(DIMENSIONS))[at] = total
    learned = {k: v / np.linalg.norm(v) for k, v in sorted(by_language.items()) if v.any()}
    return Profiles(list(learned), np.array(list(learned.values()), dtype=np.float32).reshape(-1, DIMENSIONS))


def identify(docs: DataFrame, profiles: Profiles, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``id_column``, ``lang_pred`` and ``score`` (the cosine, 0 to 1) of every whole text.

    A text that is null or has no letter, and any text if no language was learned, is ``und`` with score 0.
    """
    languages = np.array([*profiles.languages, UNDETERMINED], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _sequence_vectors()
        for batch in batches:
            for block in blocks(column(batch, "text")):
                best, score = np.full(block.rows, -1), np.zeros(block.rows)
                if len(profiles.languages):
                    cosines = _text_vectors(block, table) @ profiles.vectors.T
                    known = _has_letter(block)
                    best = np.where(known, cosines.argmax(axis=1), -1)
                    score = np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64)
                keys = batch.column(0).slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(languages[best], pa.string()), pa.array(score)], names=["key", "lang_pred", "score"]
                )

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", id_column)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document of ``root``; a third of the documents is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    profiles = learn_profiles(docs.where(~held_out))
    return identify(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
