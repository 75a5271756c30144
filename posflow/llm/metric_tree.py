"""Exact search for the vectors with the highest inner products, with M-trees.

Vectors are dealt into blocks. For each block a task builds an M-tree: pages of
entries, each with a routing vector, the radius that covers its subtree and its
distance to the page's own routing vector. A query opens pages best first; the
triangle inequality on the stored distances drops entries without computing
their distance. Inner products become distances by giving each vector of a block
one more component that makes all of them equally long.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F



PAGE = 64


class Page(NamedTuple):
    """Entries by row of the tree's vectors (for an inner page: their routing vectors)."""

    rows: np.ndarray
    to_parent: np.ndarray
    radii: np.ndarray
    below: list[Page]


class MetricTree:
    """An M-tree over integer vectors, for exact searches by inner product."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.longest = float(squares.max(initial=0))
        self.points = np.column_stack([vectors, np.sqrt(self.longest - squares)]).astype(np.float64)
        self.slack = 1e-6 * (1 + np.sqrt(self.longest))
        self.random = np.random.default_rng(3)
        self.root = self._page(np.arange(len(ids)), None)

    def _distances(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.points[rows] - point) ** 2).sum(axis=1))

    def _page(self, rows: np.ndarray, parent: int | None) -> Page:
        to_parent = lambda x: np.zeros(len(x)) if parent is None else self._distances(x, self.points[parent])
        if len(rows) <= PAGE:
            return Page(rows, to_parent(rows), np.zeros(len(rows)), [])
        routing = self.random.choice(rows, size=min(PAGE, -(-len(rows) // PAGE) + 1), replace=False)
        nearest = np.stack([self._distances(rows, self.points[r]) for r in routing])
        own = nearest.argmin(axis=0)
        if np.bincount(own).max() == len(rows):  # equal vectors: no routing vector parts them
            own = np.arange(len(rows)) * len(routing) // len(rows)
        groups = [np.flatnonzero(own == k) for k in range(len(routing))]
        kept = [k for k, group in enumerate(groups) if len(group)]
        radii = np.array([nearest[k, groups[k]].max() for k in kept])
        below = [self._page(rows[groups[k]], routing[k]) for k in kept]
        return Page(routing[kept], to_parent(routing[kept]), radii, below)

    def search(self, own_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best (score, id) of all vectors with another id; ties go to the smaller id."""
        point, length = np.append(query, 0).astype(np.float64), float(query @ query) + self.longest
        best: list[tuple[int, int]] = []  # a heap whose first entry is the worst
        limit, count = np.inf, 0
        queue: list[tuple[float, int, float, Page]] = [(0.0, 0, 0.0, self.root)]
        while queue and queue[0][0] <= limit:
            _, _, from_parent, page = heapq.heappop(queue)
            reach = np.abs(from_parent - page.to_parent) - page.radii if page is not self.root else -page.radii
            open_entries = np.flatnonzero(reach <= limit)
            rows = page.rows[open_entries]
            if page.below:
                distances = self._distances(rows, point)
                for entry, distance in zip(open_entries.tolist(), distances.tolist(), strict=True):
                    if (least := max(0.0, distance - page.radii[entry])) <= limit:
                        count += 1
                        heapq.heappush(queue, (least, count, distance, page.below[entry]))
                continue
            scores = self.vectors[rows] @ query
            worth = np.flatnonzero(scores >= (best[0][0] if len(best) == k else scores.min(initial=0)))
            for score, found in zip(scores[worth].tolist(), self.ids[rows[worth]].tolist(), strict=True):
                if found != own_id:
                    (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (score, -found))
            if len(best) == k:
                limit = np.sqrt(max(0.0, length - 2 * best[0][0])) + self.slack
        return [(score, -found) for score, found in best]


def _integers(vectors: pa.Array, size: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(1024 * values).astype(np.int64).reshape(-1, size)


def search_vectors(
    vectors: DataFrame,
    queries: Column,
    k: int = 10,
    id_column: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = 16384,
    query_rows: int = 4096,
) -> DataFrame:
    """``query_id``, ``rank``, ``id_column`` and ``score``: the k best matches of each query among all other rows.

    queries: which rows of ``vectors`` are queries. Components count as floor(1024 * x).
    Vectors that are null, empty or hold a null or a non-finite component take no part,
    and vectors of different lengths don't meet. Rows with the query's own id are never its
    matches. A task holds one block of ``block_rows`` vectors and ``query_rows`` queries.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col(id_column).isNotNull() & (F.size(vector) > 0) & usable).select(
        F.col(id_column).alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("size"), queries.alias("asks")
    )
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    parts, groups = -(-n // block_rows) or 1, -(-asking // query_rows) or 1
    deal = lambda count, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    index = rows.select("id", "vector", "size", deal(parts, 1).alias("part"), every(groups).alias("group"))
    asked = rows.where("asks").select("id", "vector", "size", every(parts).alias("part"), deal(groups, 2).alias("group"))

    def run(key: tuple, queries: pa.Table, found: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int]] = []
        if queries.num_rows and found.num_rows:
            size = key[0].as_py()
            tree = MetricTree(found["id"].to_numpy(), _integers(found["vector"].combine_chunks(), size))
            for own, query in zip(queries["id"].to_pylist(), _integers(queries["vector"].combine_chunks(), size), strict=True):
                out += [(own, match, score) for score, match in tree.search(own, query, k)]
        columns = np.array(out, dtype=np.int64).reshape(-1, 3).T
        return pa.table(dict(zip(("query_id", "id", "score"), map(pa.array, columns), strict=True)))

    keys = ("size", "part", "group")
    matches = asked.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInArrow(run, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    ranked = matches.distinct().withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth embedding of ``root`` among all others."""
    return search_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
