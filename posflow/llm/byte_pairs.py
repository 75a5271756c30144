"""Byte-pair encoding and decoding of whole texts with a given vocabulary file.

Each short word is merged on a contiguous array of part boundaries: the rank of
every adjacent pair is kept beside its boundary, the least rank is looked up
again and again, its boundary is deleted and the neighbouring ranks refreshed.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posflow.llm.texts import column

# How byte-level vocabularies cut a text into words before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# The same cut for texts below U+0250, where the letters, numbers and white space can be listed: twice as fast.
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0"
LATIN_WORDS = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+"
)
BEYOND_LATIN = re.compile("[^\x00-ɏ]")
NO_RANK = 1 << 60


def _byte_of_char() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others as characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """Token bytes by id, ids by token bytes, and special tokens, from a tokenizer's JSON text.

    Ids were given in the order of merging, so a pair's rank is the id of its joined bytes.
    """

    def __init__(self, source: str) -> None:
        spec, chars = json.loads(source), _byte_of_char()
        raw = lambda token: bytes(chars[c] for c in token)
        ids = {raw(token): number for token, number in spec["model"]["vocab"].items()}
        self.ids = ids
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = {number: token for token, number in ids.items()} | {
            number: text.encode() for text, number in self.special.items()
        }

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word."""
        if word in self.ids:
            return [self.ids[word]]
        rank = self.ids.get
        bounds = list(range(len(word) + 1))
        ranks = [rank(word[k : k + 2], NO_RANK) for k in range(len(word) - 1)]
        while ranks and (least := min(ranks)) != NO_RANK:
            k = ranks.index(least)
            del bounds[k + 1], ranks[k]
            if k < len(ranks):
                ranks[k] = rank(word[bounds[k] : bounds[k + 2]], NO_RANK)
            if k:
                ranks[k - 1] = rank(word[bounds[k - 1] : bounds[k + 1]], NO_RANK)
        return [self.ids[word[a:b]] for a, b in zip(bounds, bounds[1:], strict=False)]


class Encoder(dict):
    """Encodes texts; remembers the ids of up to ``remembered`` words."""

    def __init__(self, vocabulary: Vocabulary, remembered: int = 300_000) -> None:
        super().__init__()
        self.vocabulary, self.remembered = vocabulary, remembered
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.remembered:
            self.clear()
        ids = tuple(self.vocabulary.merge(word.encode()))
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        words = WORDS if BEYOND_LATIN.search(text) else LATIN_WORDS
        sections = self.special.split(text) if self.special else [text]
        ids: list[int] = []
        for k, section in enumerate(sections):
            if k % 2:
                ids.append(self.vocabulary.special[section])
            elif section:
                ids.extend(chain.from_iterable(map(self.__getitem__, words.findall(section))))
        return np.array(ids, dtype=np.int32)


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer file on the machine that starts the job; a few MB."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _lists(ids: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32)))


def _slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def encode(docs: DataFrame, vocabulary: str, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``id_column`` and ``ids``, the token ids of each whole text.

    vocabulary: the JSON text of a byte-level BPE tokenizer file. A null or empty
    text has an empty list. Strings of special tokens in a text become those tokens.
    """
    source = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(source.value))
        for part in chain.from_iterable(map(_slices, batches)):
            ids = [encoder.encode(x.as_py() or "") for x in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), _lists(ids)], names=["key", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {kind}, ids array<int>").withColumnRenamed("key", id_column)


def decode(tokens: DataFrame, vocabulary: str, ids: str = "ids", to: str = "text") -> DataFrame:
    """All columns of ``tokens``, and in ``to`` the text of each list of ids (null: null).

    Bytes that are no UTF-8 become U+FFFD. An id outside the vocabulary is an error.
    """
    source = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = Vocabulary(source.value).bytes
        for part in chain.from_iterable(map(_slices, batches)):
            texts = [
                None if x is None else b"".join(map(token.__getitem__, x)).decode("utf-8", "replace")
                for x in (y.values and y.values.to_pylist() if y.is_valid else None for y in column(part, ids))
            ]
            yield part.append_column(to, pa.array(texts, pa.string()))

    kept = tokens.drop(to)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{fields}, `{to}` string")


def token_digests(spark: SparkSession, root: str, vocabulary_file: str | None = None) -> DataFrame:
    """Per document of ``root``, its token count and digests of its ids and of the text they decode to."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = read_vocabulary(path)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    decoded = decode(encode(docs, vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
