"""Align the tokens of two tokenizers over a corpus, and count in how many documents each token pair meets.

Side A is a byte-level BPE vocabulary, side B a sentencepiece model. Byte offsets at
which tokens of both sides end cut a text into groups, and every A and B token of a
group are linked. The documents that hold each pair are counted by external sorting:
blocks of documents send their pairs, partitioned by A token, as zstd runs sorted by
A, then B token. A task keeps the runs it gets in a temporary file and merges them with
a heap; once all pairs of an A token have passed, its highest count is known. The runs
are then read again, and each block gets the counts of its own pairs back. A pair
reaches the merge once a block, however many documents hold it, so no token is hot.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
import struct
import tempfile
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import add, itemgetter
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from posflow.llm.byte_pairs import Vocabulary, read_vocabulary
from posflow.llm.texts import blocks, column
from posflow.workspace import checkpoint_root

BLOCK_BYTES = 4 << 20
PARTS = 256
LONG = 5_000
IN_MEMORY = 1 << 20  # pairs that a merging task sorts in memory before it writes them as a run
RUN_ROWS = 1 << 16

# A blank between two characters that are no white space begins a token on both sides.
SECTIONS = re.compile(r"(?<=\S)(?= \S)")
# How byte-level vocabularies cut a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Sections(NamedTuple):
    """Aligned text sections: what each has of tokens, groups and links, its groups in writing, and its linked pairs."""

    sizes: np.ndarray
    written: list[str | None]  # None if a side loses or changes bytes
    until: np.ndarray  # where the pairs of each section end
    pairs: np.ndarray
    times: np.ndarray


class Aligner:
    """Encodes sections with both tokenizers and finds where their tokens end together."""

    def __init__(self, byte_bpe: str, pieces: bytes) -> None:
        vocabulary = Vocabulary(byte_bpe)
        own = {token: k for token, k in vocabulary.ids.items() if token.decode("latin-1") not in vocabulary.special}
        self.a = Encoding("a", pat_str=WORDS, mergeable_ranks=own, special_tokens={})
        self.a_alone = Tokenizer.from_str(byte_bpe)
        self.a_alone.encode_special_tokens = True  # their strings are plain text here
        self.a_alone.no_truncation()
        self.a_alone.no_padding()
        self.a_bytes = [vocabulary.bytes.get(k, b"") for k in range(max(vocabulary.bytes) + 1)]
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [self._piece(k) for k in range(self.b.get_piece_size())]
        self.a_lengths, self.b_lengths = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        # Sections can only be encoded by themselves if no piece goes on over a blank.
        self.apart = not any(re.search(rb"[^ ] ", x) for x in self.b_bytes)

    def _piece(self, k: int) -> bytes:
        piece = self.b.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()

    def sections(self, text: str) -> list[str]:
        """The sections of a text, to which a blank is prefixed."""
        return SECTIONS.split(" " + text) if self.apart else [" " + text]

    def _encode(self, sections: list[str], alone: bool) -> Iterator[tuple[list[int], list[int], list[int] | None]]:
        """The tokens of sections as one text, and the bytes of each; halves them until those that don't fit are found."""
        text = "".join(sections)
        a = self.a_alone.encode(text, add_special_tokens=False).ids if alone else self.a.encode_ordinary(text)
        b = self.b.encode(text[1:], num_threads=1)
        data = text.encode()
        if all(b"".join(map(known.__getitem__, x)) == data for known, x in ((self.a_bytes, a), (self.b_bytes, b))):
            yield a, b, [len(x.encode()) for x in sections]
        elif len(sections) == 1:
            yield [], [], None
        else:
            half = len(sections) // 2
            yield from self._encode(sections[:half], alone)
            yield from self._encode(sections[half:], alone)

    def align(self, sections: list[str]) -> Sections:
        # Very long ones, and those before which or after which white space could join, are encoded by themselves.
        alone = [not self.apart or len(x) > LONG or x[-1].isspace() for x in sections]
        order = [k for k, x in enumerate(alone) if not x] + [k for k, x in enumerate(alone) if x]
        together = len(sections) - sum(alone)
        parts = list(self._encode([sections[k] for k in order[:together]], False)) if together else []
        parts += chain.from_iterable(self._encode([sections[k]], True) for k in order[together:])
        a, b = (np.fromiter(chain.from_iterable(x[side] for x in parts), np.int64) for side in (0, 1))
        lengths = np.array(list(chain.from_iterable([0] if x[2] is None else x[2] for x in parts)), np.int64)

        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
        n_a, n_b = np.bincount(a_group, minlength=len(shared)), np.bincount(b_group, minlength=len(shared))
        section = np.array(order, np.int64)[np.searchsorted(np.cumsum(lengths), shared)]
        sizes = np.zeros((len(sections), 4), np.int64)
        np.add.at(sizes, section, np.stack([n_a, n_b, np.ones_like(n_a), n_a * n_b], axis=1))

        pairs, times, of = _links(a, b, n_a, n_b)
        of = section[of]
        by_section = np.argsort(of, kind="stable")
        until = np.append(0, np.cumsum(np.bincount(of, minlength=len(sections))))
        return Sections(sizes, self._written(a, b, a_group, b_group, section, sizes), until, pairs[by_section], times[by_section])

    def _written(self, a, b, a_group, b_group, section, sizes) -> list[str | None]:
        """Groups such as ``12,7|5;3|9,4`` for each section."""
        place = np.concatenate([2 * a_group, 2 * b_group + 1])
        order = np.argsort(place, kind="stable")
        place = place[order]
        last = np.diff(place, append=-1) != 0
        signs = np.array([",", "|", ";"])[np.where(last, 1 + place % 2, 0)].tolist()
        tokens = list(map(add, map(str, np.concatenate([a, b])[order].tolist()), signs))
        written: list[str | None] = [None] * len(sizes)
        of = section[place // 2]
        cuts = np.flatnonzero(np.diff(of, prepend=-1, append=-1)).tolist()
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            written[of[low]] = "".join(tokens[low:high])[:-1]
        return written


def _links(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked pairs, how often, and their group; ``n_a`` and ``n_b`` are the tokens of each group."""
    a_from, b_from = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    links = np.where(n_a * n_b > LONG, 0, n_a * n_b)
    of = np.repeat(np.arange(len(links)), links)
    k = np.arange(len(of)) - np.repeat(np.cumsum(links) - links, links)
    pairs = [a[a_from[of] + k // n_b[of]] << 32 | b[b_from[of] + k % n_b[of]]]
    times, groups = [np.ones(len(of), np.int64)], [of]
    for group in np.flatnonzero(n_a * n_b > LONG).tolist():  # few different tokens, repeated very often
        left, n_left = np.unique(a[a_from[group] :][: n_a[group]], return_counts=True)
        right, n_right = np.unique(b[b_from[group] :][: n_b[group]], return_counts=True)
        pairs.append((left[:, None] << 32 | right).ravel())
        times.append((n_left[:, None] * n_right).ravel())
        groups.append(np.full(len(pairs[-1]), group))
    return np.concatenate(pairs), np.concatenate(times), np.concatenate(groups)


def _pack(*columns: np.ndarray) -> bytes:
    return zstandard.compress(np.concatenate(columns).astype(np.int64).tobytes(), 1)


def _unpack(data: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.int64).reshape(columns, -1)


def _pack_run(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    return _pack(np.diff(pairs, prepend=0), counts)


def _unpack_run(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = _unpack(data, 2)
    return np.cumsum(steps), counts


def _summed(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, in order, with the sum of its counts."""
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _block_row(aligner: Aligner, texts: list[str | None]) -> dict[str, object]:
    """The documents' own figures, their pairs, and the block's pairs as one run for each part."""
    numbers: dict[str, int] = {}
    sections = [[numbers.setdefault(x, len(numbers)) for x in aligner.sections(text)] if text else [] for text in texts]
    known = aligner.align(list(numbers))
    written = [[known.written[k] for k in own] for own in sections]
    sections = [[] if None in own else held for own, held in zip(written, sections, strict=True)]
    digests = [
        hashlib.sha256(";".join(own).encode()).hexdigest() if held else ""
        for own, held in zip(written, sections, strict=True)
    ]
    of = np.repeat(np.arange(len(texts)), list(map(len, sections)))
    numbers = np.fromiter(chain.from_iterable(sections), np.int64, len(of))
    sizes = np.zeros((len(texts), 4), np.int64)
    np.add.at(sizes, of, known.sizes[numbers])

    # All pairs of all sections, then each pair once a document.
    widths = np.diff(known.until)[numbers]
    at = np.arange(widths.sum()) + np.repeat(known.until[numbers] - np.cumsum(widths) + widths, widths)
    pairs, inverse = np.unique(known.pairs, return_inverse=True)
    order = np.argsort((pairs >> 32) % PARTS, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    entries, times = _summed(np.repeat(of, widths) << 32 | place[inverse[at]], known.times[at])
    per_document = np.bincount(entries >> 32, minlength=len(texts))
    entries &= 0xFFFFFFFF
    documents = np.bincount(entries, minlength=len(pairs))

    pairs = pairs[order]
    parts = (pairs >> 32) % PARTS
    cuts = np.append(np.flatnonzero(np.diff(parts, prepend=-1)), len(parts))
    runs = [
        {"part": int(parts[low]), "run": _pack_run(pairs[low:high], documents[low:high])}
        for low, high in zip(cuts[:-1], cuts[1:], strict=True)
    ]
    return {"sizes": sizes, "digests": digests, "runs": runs, "entries": _pack(entries, times), "held": _pack(per_document)}


def _merge(runs: list[Iterator[tuple[np.ndarray, np.ndarray]]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of one A token after the other, with their counts over all runs."""

    def by_token(run: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for pairs, counts in run:
            cuts = np.append(np.flatnonzero(np.diff(pairs >> 32, prepend=-1)), len(pairs))
            for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                yield int(pairs[low] >> 32), pairs[low:high], counts[low:high]

    merged = heapq.merge(*map(by_token, runs), key=itemgetter(0))
    for _, found in groupby(merged, key=itemgetter(0)):
        _, pairs, counts = zip(*found, strict=True)
        yield _summed(np.concatenate(pairs), np.concatenate(counts))


def _write_run(file: BinaryIO, pairs: np.ndarray, counts: np.ndarray) -> list[tuple[int, int]]:
    """Write a sorted run in pieces; returns where each of them lies."""
    places = []
    for at in range(0, len(pairs), RUN_ROWS):
        data = _pack_run(pairs[at : at + RUN_ROWS], counts[at : at + RUN_ROWS])
        places.append((file.tell(), len(data)))
        file.write(data)
    return places


def _read_run(file: BinaryIO, places: list[tuple[int, int]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for at, length in places:
        file.seek(at)
        yield _unpack_run(file.read(length))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each run received, twice the documents that hold each of its pairs, plus 1 for the most frequent of an A token."""
    header = struct.Struct("<qqq")
    with tempfile.TemporaryFile() as received, tempfile.TemporaryFile() as sorted_runs:
        runs, held, size = [], [], 0
        for block, part, run in chain.from_iterable(zip(*map(pa.Array.to_pylist, batch.columns), strict=True) for batch in batches):
            received.write(header.pack(block, part, len(run)) + run)
            held.append(_unpack_run(run))
            size += len(held[-1][0])
            if size > IN_MEMORY:
                runs.append(_write_run(sorted_runs, *_summed(*map(np.concatenate, zip(*held, strict=True)))))
                held, size = [], 0
        if held:
            runs.append(_write_run(sorted_runs, *_summed(*map(np.concatenate, zip(*held, strict=True)))))
        if not runs:
            return
        pairs, answers = [], []
        for own, counts in _merge([_read_run(sorted_runs, places) for places in runs]):
            pairs.append(own)
            answers.append(2 * counts + (counts == counts.max()))
        pairs, answers = np.concatenate(pairs), np.concatenate(answers)

        received.seek(0)
        heads = iter(lambda: received.read(header.size), b"")
        rows = ((block, part, received.read(length)) for block, part, length in map(header.unpack, heads))
        while some := list(islice(rows, 512)):
            found = [_pack(answers[np.searchsorted(pairs, _unpack_run(run)[0])]) for _, _, run in some]
            yield pa.RecordBatch.from_pydict(
                {
                    "block": pa.array([x[0] for x in some], pa.int64()),
                    "part": pa.array([x[1] for x in some], pa.int64()),
                    "answer": pa.array(found, pa.binary()),
                }
            )


def align_tokens(
    docs: DataFrame, byte_bpe: str, pieces: bytes, text: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """``id_column``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups_sha256``.

    byte_bpe: the JSON text of a byte-level BPE tokenizer; it encodes a blank and the text.
    pieces: a sentencepiece model that adds this blank itself. Both take strings of special
    tokens as plain text. A pair's count is the number of rows in which it is linked at least
    once. ``n_best`` are the links whose pair has the highest count of all pairs of its A
    token, ties included; ``count_sum`` adds up the counts of all links. The digest is that
    of the groups in writing, such as ``12,7|5;3|9,4``: A ids, then B ids.

    A text has no tokens if it is null or empty, or if one side can't give it back byte for
    byte: zeros, and an empty digest. Each row is a document of its own, also if rows or ids
    repeat or are null. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    models = spark.sparkContext.broadcast((byte_bpe, pieces))
    kind = docs.schema[id_column].dataType.simpleString()
    figures = ["n_a", "n_b", "n_groups", "n_links"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*models.value)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = column(batch, "text")
            for part in blocks(texts, BLOCK_BYTES):
                row = _block_row(aligner, texts.slice(part.first, part.rows).to_pylist())
                columns = [batch.column(0).slice(part.first, part.rows), *map(pa.array, row["sizes"].T), pa.array(row["digests"])]
                own = pa.StructArray.from_arrays([pa.concat_arrays([x]) for x in columns], ["key", *figures, "groups_sha256"])
                runs = pa.array([row["runs"]], pa.list_(pa.struct([("part", pa.int64()), ("run", pa.binary())])))
                offsets = pa.array([0, part.rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block]),
                        pa.ListArray.from_arrays(offsets, own),
                        runs,
                        pa.array([row["entries"]], pa.binary()),
                        pa.array([row["held"]], pa.binary()),
                    ],
                    names=["block", "own", "runs", "entries", "held"],
                )
                block += 1

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                entries, times = _unpack(column(batch, "entries")[k].as_py(), 2)
                (held,) = _unpack(column(batch, "held")[k].as_py(), 1)
                parts = sorted(column(batch, "answers")[k].as_py() or [], key=itemgetter("part"))
                answers = np.concatenate([np.empty(0, np.int64), *(_unpack(x["answer"], 1)[0] for x in parts)])[entries]
                until = np.append(0, np.cumsum(held))
                per_document = lambda x, until=until: pa.array(np.diff(np.append(0, np.cumsum(x))[until]))
                own = column(batch, "own")[k].values
                yield pa.RecordBatch.from_arrays(
                    [*own.flatten(), per_document(times * (answers & 1)), per_document(times * (answers >> 1))],
                    names=["key", *figures, "groups_sha256", "n_best", "count_sum"],
                )

    own = f"key: {kind}, {', '.join(f'{x}: bigint' for x in figures)}, groups_sha256: string"
    encoded = docs.select(F.col(id_column).alias("key"), F.col(text).alias("text")).mapInArrow(
        encode,
        f"block long, own array<struct<{own}>>, runs array<struct<part: bigint, run: binary>>, entries binary, held binary",
    ).checkpoint()
    runs = encoded.select("block", F.explode("runs").alias("x")).select("block", "x.part", "x.run")
    answers = runs.repartition("part").mapInArrow(_count, "block long, part long, answer binary")
    answers = answers.groupBy("block").agg(F.collect_list(F.struct("part", "answer")).alias("answers"))
    found = encoded.drop("runs").join(answers, "block", "left").mapInArrow(
        finish, f"{own.replace(':', '')}, n_best long, count_sum long"
    )
    return found.select(F.col("key").alias(id_column), *figures, "n_best", "count_sum", "groups_sha256")


def token_alignment(
    spark: SparkSession, root: str, byte_bpe_file: str | None = None, piece_file: str | None = None
) -> DataFrame:
    """The aligned tokens of every document of ``root``."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(piece_file or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    byte_bpe = read_vocabulary(byte_bpe_file or os.path.join(folder, "byte_bpe_50k.json"))
    return align_tokens(spark.read.parquet(f"{root}/documents.parquet"), byte_bpe, pieces)
