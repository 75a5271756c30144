"""Texts as sets of word sequences, and the groups that links between them make."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posflow.llm.texts import LOWER, Block, hash_ranges, row_of, split_words, window_hashes


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of ``size`` consecutive words of each row, ascending, and where each row starts in them.

    A-Z count as a-z. A row with fewer words has all of them as its only sequence.
    """
    block = block._replace(data=LOWER[block.data])
    words = split_words(block)
    hashes = hash_ranges(block.data, words.start, words.end)
    found, of = window_hashes(hashes, size), row_of(words.rows)
    inner = of[: len(found)] == of[size - 1 : size - 1 + len(found)]
    found, of = found[inner], of[: len(found)][inner]
    short = np.flatnonzero((np.diff(words.rows) > 0) & (np.diff(words.rows) < size))
    whole = [window_hashes(hashes[words.rows[r] : words.rows[r + 1]], words.rows[r + 1] - words.rows[r])[0] for r in short]
    at = np.searchsorted(of, short)
    found = np.insert(found, at, np.array(whole, dtype=np.uint64))
    of = np.insert(of, at, short)
    bounds = np.searchsorted(of, np.arange(block.rows + 1))
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        found[low:high].sort()
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    return found[new], np.searchsorted(of[new], np.arange(block.rows + 1))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets of distinct hashes are linked."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def connected(links: DataFrame) -> DataFrame:
    """``doc`` and ``component`` (the least id it can reach) of all ids in the links ``a``, ``b``."""
    links = links.union(links.select("b", "a")).distinct().checkpoint()
    labels = links.groupBy(F.col("a").alias("doc")).agg(F.least("doc", F.min("b")).alias("component")).checkpoint()
    while True:
        of = lambda name: labels.select(F.col("doc").alias(name), F.col("component").alias(f"{name}_component"))
        near = links.join(of("b"), "b").groupBy(F.col("a").alias("doc")).agg(F.min("b_component").alias("near"))
        least = labels.join(near, "doc").select("doc", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        jumped = least.join(of("next"), "next").select("doc", "old", F.col("next_component").alias("component")).checkpoint()
        labels = jumped.select("doc", "component")
        if jumped.where("old != component").isEmpty():
            return labels
