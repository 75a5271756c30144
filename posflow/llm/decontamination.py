"""Find benchmark items in a corpus by greedy string tiling.

Short word sequences that a text shares with an item are the seeds. From them the
longest matches of unmarked words are marked again and again, in any order, so an
item is also found when its passages were rearranged. The share of an item's words
under these tiles decides whether the text gives it away. An item too short for a
seed is found where a text holds all of its words in a row.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posflow.llm.texts import LOWER, NOT_LETTER, Block, Words, blocks, column, hash_ranges, row_of, split_words, window_hashes

MIN_TILE = 5
PART_BYTES = 16 << 20

NOT_WORD = NOT_LETTER.copy()
NOT_WORD[0x30:0x3A] = False  # digits belong to words

# First two UTF-8 bytes of Chinese characters and Japanese kana: U+2E80 to U+9FFF, U+F900 to U+FAFF, from U+20000 on.
UNSPACED = ((0xE2BA, 0xE9BF), (0xEFA4, 0xEFAB), (0xF0A0, 0xF0BF))
MARKS = 0xE380  # their punctuation, U+3000 to U+303F


class Items(NamedTuple):
    """Word hashes of benchmark items, and the sorted hashes of their seeds with item and place.

    short: for each number of words too small for a seed, the sorted hashes of such items, and the items.
    """

    ids: np.ndarray
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray
    present: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def _split_unspaced(block: Block, words: Words) -> Words:
    """Make each character of a script without blanks a word of its own, and leave out its punctuation."""
    lead = np.flatnonzero(block.data[:-1] >= UNSPACED[0][0] >> 8)
    pair = block.data[lead].astype(np.int64) << 8 | block.data[lead + 1]
    lead = lead[np.logical_or.reduce([(low <= pair) & (pair <= high) for low, high in UNSPACED])]
    if not len(lead):
        return words
    cuts = np.union1d(lead, lead + np.where(block.data[lead] < 0xF0, 3, 4))
    word = np.searchsorted(words.start, cuts, side="right") - 1
    cuts = cuts[(cuts > words.start[word]) & (cuts < words.end[word])]
    start, end = np.union1d(words.start, cuts), np.union1d(words.end, cuts)
    mark = (block.data[start] == MARKS >> 8) & (block.data[np.minimum(start + 1, end - 1)] == MARKS & 0xFF)
    return Words(start[~mark], end[~mark], np.searchsorted(start[~mark], block.offsets))


def _hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    block = block._replace(data=LOWER[block.data])
    words = _split_unspaced(block, split_words(block, NOT_WORD))
    return hash_ranges(block.data, words.start, words.end), words.rows


def _seeds(hashes: np.ndarray, rows: np.ndarray, size: int = MIN_TILE) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the ``size`` words at each place, and the places where these stay within their row."""
    of, seeds = row_of(rows), window_hashes(hashes, size)
    return seeds, np.flatnonzero(of[: len(seeds)] == of[size - 1 : size - 1 + len(seeds)])


def _matches(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places in ``wanted`` and in the sorted ``known`` that hold the same hash."""
    low, high = (np.searchsorted(known, wanted, side) for side in ("left", "right"))
    counts = high - low
    hits = np.repeat(low, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(np.arange(len(wanted)), counts), hits


def _items(table: pa.Table) -> Items:
    words, seeds, item, place = [], [], [], []
    for chunk in table["text"].chunks:
        for block in blocks(chunk):
            hashes, rows = _hashes(block)
            found, at = _seeds(hashes, rows)
            own = row_of(rows)[at]
            seeds.append(found[at])
            item.append(own + len(words))
            place.append(at - rows[own])
            words += np.split(hashes, rows[1:-1])
    seeds, item, place = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (seeds, item, place))
    order = np.argsort(seeds, kind="stable")
    present = np.zeros(1 << 20, dtype=bool)
    present[(seeds % np.uint64(len(present))).astype(np.int64)] = True
    lengths, short = np.array([len(w) for w in words], dtype=np.int64), {}
    for size in np.unique(lengths[(lengths > 0) & (lengths < MIN_TILE)]).tolist():
        own = np.flatnonzero(lengths == size)
        whole = window_hashes(np.concatenate([words[i] for i in own]), size)[::size]
        by_hash = np.argsort(whole, kind="stable")
        short[size] = whole[by_hash], own[by_hash]
    return Items(table["item"].to_numpy(), words, seeds[order], item[order], place[order], present, short)


def tiled(item: np.ndarray, text: np.ndarray, seeds: np.ndarray) -> int:
    """How many words of ``item`` greedy tiling marks; seeds: rows of (place in item, place in text)."""
    matches, run = [], None
    diagonal = seeds[:, 1] - seeds[:, 0]
    for i, j in seeds[np.lexsort((seeds[:, 0], diagonal))].tolist():
        if run and j - i == run[1] - run[0] and i == run[2] + 1:
            run[2] = i
        else:
            run = [i, j, i]
            matches.append(run)
    queue = [(-(last - i + MIN_TILE), i, j) for i, j, last in matches]
    heapq.heapify(queue)
    item_marked, text_marked = np.zeros(len(item), dtype=bool), np.zeros(len(text), dtype=bool)
    while queue:
        length, i, j = heapq.heappop(queue)
        marked = item_marked[i : i - length] | text_marked[j : j - length]
        if not marked.any():
            item_marked[i : i - length] = text_marked[j : j - length] = True
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[1], marked, [1]])))
        for low, high in edges.reshape(-1, 2).tolist():
            if high - low >= MIN_TILE:
                heapq.heappush(queue, (low - high, i + low, j + low))
    return int(item_marked.sum())


def _search(items: Items, coverage: float, block: Block) -> Iterator[tuple[int, int, float]]:
    """Row, item and coverage of what the block's texts give away."""
    hashes, rows = _hashes(block)
    for size, (known, own) in items.short.items():
        windows, at = _seeds(hashes, rows, size)
        which, hits = _matches(known, windows[at])
        held = np.unique(np.column_stack([row_of(rows)[at[which]], own[hits]]), axis=0)
        yield from ((row, item, 1.0) for row, item in held.tolist())
    seeds, at = _seeds(hashes, rows)
    at = at[items.present[(seeds[at] % np.uint64(len(items.present))).astype(np.int64)]]
    which, hits = _matches(items.seeds, seeds[at])
    if not len(hits):
        return
    at = at[which]
    row, item = row_of(rows)[at], items.item[hits]
    order = np.lexsort((item, row))
    row, item, at, place = row[order], item[order], at[order], items.place[hits][order]
    cuts = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (item[1:] != item[:-1]), [True]]))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        words = items.words[item[a]]
        if MIN_TILE * len(np.unique(place[a:b])) < coverage * len(words):
            continue
        text = hashes[rows[row[a]] : rows[row[a] + 1]]
        share = tiled(words, text, np.column_stack([place[a:b], at[a:b] - rows[row[a]]])) / len(words)
        if share >= coverage:
            yield int(row[a]), int(item[a]), share


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6, text: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """``id_column``, ``item_id``, ``coverage`` and ``item_words`` for each item that a whole text gives away.

    benchmark: ``item_id`` and ``text``. Words are runs of letters and digits in lower case,
    and single characters of Chinese and Japanese. An item of fewer than five words is found
    where a text holds them all in a row; ``item_words``, its number of words, tells how much
    such a find says. Null texts and texts without words match nothing. The benchmark is
    taken in parts of about 16 MB, each of which every task holds while it reads the corpus.
    """
    usable = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item"), "text")
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    rows = docs.select(F.col(id_column).alias("doc"), F.col(text).alias("text"))
    found = None
    for part in range(parts):
        own = usable.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        shared = docs.sparkSession.sparkContext.broadcast(own.toArrow())

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = _items(shared.value)
            for batch in batches:
                for block in blocks(column(batch, "text")):
                    leaks = list(_search(items, coverage, block))
                    row, item, share = zip(*leaks, strict=True) if leaks else ((), (), ())
                    words = [len(items.words[i]) for i in item]
                    keys = batch.column(0).take(pa.array(np.array(row, dtype=np.int64) + block.first))
                    ids = pa.array(items.ids[np.array(item, dtype=np.int64)], pa.int64())
                    found = [keys, ids, pa.array(share, pa.float64()), pa.array(words, pa.int32())]
                    yield pa.RecordBatch.from_arrays(found, names=["doc", "item_id", "coverage", "item_words"])

        leaks = rows.mapInArrow(run, "doc long, item_id long, coverage double, item_words int")
        found = leaks if found is None else found.unionByName(leaks)
    return found.withColumnRenamed("doc", id_column)


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that documents of ``root`` give away."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
