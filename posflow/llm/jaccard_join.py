"""Exact similarity join of texts as word-sequence sets, by PartEnum signatures.

Sets are banded by size, and within two neighbouring bands two similar sets differ in a
known number of elements at most. The elements' domain is cut into parts and each part
into cells: in some part so few elements differ that most cells hold the same ones.
Every choice of that many cells of a part is a signature, so two similar sets always
share one. Sets that share signatures are compared, which decides the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb, log
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posflow.llm.shingles import connected, shingle_sets, similar
from posflow.llm.texts import blocks, column, mix, row_of
from posflow.workspace import checkpoint_root, free_finished, fresh_dir

SHINGLE = 4
SKETCH_BITS = 512
BUCKET_CHUNK = 4096
LARGEST_SET = 2**31


class Scheme(NamedTuple):
    """How the sets of two neighbouring size bands are signed."""

    parts: int
    cells: int
    chosen: tuple[tuple[int, ...], ...]


@lru_cache(maxsize=8)
def size_bands(percent: int) -> np.ndarray:
    """The largest size of each band; similar sets are in the same band or in neighbouring ones."""
    largest = [0]
    while largest[-1] < LARGEST_SET:
        largest.append(100 * (largest[-1] + 1) // percent)
    return np.array(largest)


@lru_cache(maxsize=4096)
def scheme(band: int, percent: int, elements: float) -> Scheme | None:
    """The fewest signatures for sets of this band and the one below that cover ``elements`` elements on average.

    None if similar sets of these sizes are equal. Signatures of small sets cover three fifths of them.
    """
    bands = size_bands(percent)
    differ = 2 * (100 - percent) * int(bands[band]) // (100 + percent)
    smallest = int(bands[max(0, band - 2)]) + 1
    if not differ:
        return None
    found = []
    for within in range(4):  # elements that may differ in the part with the fewest
        parts = differ // (within + 1) + 1
        if differ // parts == within:
            for cells in range(within + 1, within + 5):
                covered = smallest * (cells - within) / (parts * cells)
                enough = covered >= min(elements, 0.6 * smallest)
                count = parts * comb(cells, within)
                found.append((not enough, count if enough else -covered, parts, cells, within))
    _, _, parts, cells, within = min(found)
    return Scheme(parts, cells, tuple(combinations(range(cells), cells - within)))


def _signatures(sets: np.ndarray, bounds: np.ndarray, percent: int, elements: float) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of all rows, and the row of each."""
    sizes = np.diff(bounds)
    bands = np.searchsorted(size_bands(percent), sizes)
    found, rows = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for band in np.unique(bands[sizes > 0]).tolist():
        own = np.flatnonzero(bands == band)
        at = np.arange(sizes[own].sum()) + np.repeat(bounds[own] - np.cumsum(sizes[own]) + sizes[own], sizes[own])
        held, of = sets[at], np.repeat(np.arange(len(own)), sizes[own])
        for level in (band, band + 1):
            if (plan := scheme(level, percent, elements)) is None:
                continue
            width = plan.parts * plan.cells
            content = np.zeros(len(own) * width, np.uint64)
            np.add.at(content, of * width + (held % np.uint64(width)).astype(np.int64), mix(held + np.uint64(level)))
            content = mix(content + np.tile(np.arange(width, dtype=np.uint64), len(own))).reshape(-1, plan.cells)
            signed = np.stack([content[:, cells].sum(axis=1) * np.uint64(2 * k + 1) for k, cells in enumerate(plan.chosen)], axis=1)
            found.append(mix(signed + np.uint64(level)).ravel())
            rows.append(np.repeat(own, plan.parts * len(plan.chosen)))
    return np.concatenate(found), np.concatenate(rows)


def _parity_bitmaps(sets: np.ndarray, bounds: np.ndarray, widths: np.ndarray) -> pa.Array:
    """A bit for each residue of the elements modulo the row's width, a power of two from 8 on.

    Two bitmaps of one width never differ in more bits than their sets in elements.
    """
    ends = np.append(0, np.cumsum(widths))
    at = np.repeat(ends[:-1], np.diff(bounds)) + (mix(sets) & (np.repeat(widths, np.diff(bounds)) - 1).astype(np.uint64)).astype(np.int64)
    odd = np.packbits((np.bincount(at, minlength=ends[-1]) & 1).astype(np.uint8))
    return _binary([odd[a:b] for a, b in zip(ends[:-1] // 8, ends[1:] // 8, strict=True)])


def _bitmaps(sets: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """A bitmap of ``SKETCH_BITS`` for each row, and one with a bit or more for each element."""
    fixed = np.full(len(bounds) - 1, SKETCH_BITS)
    grown = 1 << np.ceil(np.log2(np.maximum(np.diff(bounds), SKETCH_BITS))).astype(np.int64)
    return [_parity_bitmaps(sets, bounds, widths) for widths in (fixed, grown)]


def _differing(left: np.ndarray, right: np.ndarray) -> int:
    """In how many bits two bitmaps differ, once the wider one is folded to the width of the other."""
    width = min(len(left), len(right))
    folded = (np.bitwise_xor.reduce(x.reshape(-1, width), axis=0) for x in (left, right))
    return int(np.bitwise_count(np.bitwise_xor(*folded)).sum(dtype=np.int64))


def _each_set(texts: DataFrame, schema: str, describe) -> DataFrame:
    """``describe(sets, bounds)`` gives the columns after ``doc`` for each row of ``texts``."""
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(column(batch, "text")):
                keys = column(batch, "doc").slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays([keys, *describe(*shingle_sets(block, SHINGLE))], names=names)

    return texts.select("doc", "text").mapInArrow(run, schema)


def _summed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array(np.diff(np.append(np.uint64(0), np.cumsum(values))[bounds]).view(np.int64))


def _content(sets: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """Size and two digests of each set, which tell equal ones."""
    return [pa.array(np.diff(bounds)), _summed(mix(sets), bounds), _summed(mix(sets ^ np.uint64(0x5DEECE66D)), bounds)]


def _binary(rows: list[np.ndarray] | np.ndarray) -> pa.Array:
    return pa.array([x.tobytes() for x in rows], pa.binary())


def _shared_signatures(signed: DataFrame, nodes: DataFrame) -> DataFrame:
    """``bucket``, ``doc``, ``pivot`` (the bucket's least id) and ``times``, for the signatures that several sets have.

    Signatures that the same texts share, ``times`` many, make one bucket. A text has many
    signatures and each once, so no signature holds more than a small share of the rows.
    Of texts with equal sets only the first, which is in ``nodes``, stays.
    """
    rows = signed.select("doc", F.explode("signatures").alias("signature"))
    same = Window.partitionBy("signature")
    members = F.bit_xor(F.xxhash64("doc")).over(same), F.count("*").over(same)
    counted = rows.select("doc", F.min("doc").over(same).alias("pivot"), F.max("doc").over(same).alias("last"), F.xxhash64(*members).alias("bucket"))
    merged = counted.where("pivot < last").groupBy("bucket", "doc", "pivot").agg(F.count("*").alias("times"))
    return merged.join(nodes, "doc", "left_semi")


def _candidates(shared: DataFrame, groups: DataFrame, sketches: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs ``a``, ``b`` of a bucket that are in different groups and may be similar, going by their bitmaps.

    nearest: only the most similar partner of each set in each bucket. A large bucket is
    dealt out in chunks, and every two of them are compared in a task of their own.
    """
    rows = shared.select("bucket", "doc").join(groups, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    mixed = rows.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size")
    )
    mixed = mixed.where("low < high").select("bucket", F.ceil(F.col("size") / BUCKET_CHUNK).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("doc"), "chunks").cast("int")
    dealt = rows.join(mixed, "bucket").withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, chunks - 1)")))
    group = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    dealt = dealt.select(group.alias("task"), "doc", "component").join(sketches, "doc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            tasks = table["task"].to_numpy()
            cut = int(np.searchsorted(tasks, tasks[-1])) if len(tasks) else 0
            yield from _near_pairs(table.slice(0, cut), percent, nearest)
            held = table.slice(cut)
        if held is not None:
            yield from _near_pairs(held, percent, nearest)

    ordered = dealt.repartition("task").sortWithinPartitions("task", "doc")
    return ordered.mapInArrow(run, "a long, b long").distinct()


def _near_pairs(rows: pa.Table, percent: int, nearest: bool) -> Iterator[pa.RecordBatch]:
    """Pairs within the same task, by their distance in the ordered rows."""
    if not rows.num_rows:
        return
    task, doc, group, size = (rows[x].to_numpy() for x in ("task", "doc", "component", "n"))
    sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(task), -1)
    best = np.full(len(task), SKETCH_BITS + 1)
    partner = np.zeros(len(task), np.int64)
    step = 1
    while len(at := np.flatnonzero(task[step:] == task[:-step])) if step < len(task) else False:
        to = at + step
        apart = (group[at] != group[to]) & (
            100 * np.minimum(size[at], size[to]) >= percent * np.maximum(size[at], size[to])
        )
        at, to = at[apart], to[apart]
        differ = np.bitwise_count(sketch[at] ^ sketch[to]).sum(axis=1, dtype=np.int64)
        near = (100 + percent) * differ <= (100 - percent) * (size[at] + size[to])
        at, to, differ = at[near], to[near], differ[near]
        if nearest:
            closer = differ < best[at]
            best[at[closer]], partner[at[closer]] = differ[closer], to[closer]
        elif len(at):
            yield pa.RecordBatch.from_arrays([pa.array(doc[at]), pa.array(doc[to])], names=["a", "b"])
        step += 1
    found = np.flatnonzero(best <= SKETCH_BITS)
    if len(found):
        yield pa.RecordBatch.from_arrays([pa.array(doc[found]), pa.array(doc[partner[found]])], names=["a", "b"])


def _stored(rows: DataFrame) -> DataFrame:
    """The rows, written and read back, so that Spark knows their size and broadcasts them if they are few."""
    path = fresh_dir(rows.sparkSession, "similar")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _bucketed(sets: DataFrame) -> str:
    """Write the sets as a table bucketed by ``doc``, so that joins leave them in place; returns its name."""
    spark, name = sets.sparkSession, f"similar_{uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sets.write.bucketBy(buckets, "doc").sortBy("doc").format("parquet").saveAsTable(name)
    return name


def _compared(pairs: DataFrame, sets: DataFrame, by: str, fits) -> DataFrame:
    """The pairs ``a``, ``b`` for which ``fits(left, right, n)`` holds; n: the sum of their sets' sizes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(column(batch, "left"), column(batch, "right"), column(batch, "total").to_pylist(), strict=True)
            kept = [fits(left.as_buffer(), right.as_buffer(), total) for left, right, total in sides]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    left, right = (sets.select(F.col("doc").alias(x), F.col("n").alias(f"n_{x}"), F.col(by).alias(y)) for x, y in (("a", "left"), ("b", "right")))
    rows = pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right", F.expr("n_a + n_b").alias("total"))
    return rows.mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar; only sets whose bitmaps allow it are moved."""

    def may_be(left, right, total: int) -> bool:
        return (100 + percent) * _differing(np.frombuffer(left, np.uint8), np.frombuffer(right, np.uint8)) <= (100 - percent) * total

    def are(left, right, total: int) -> bool:
        return similar(np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64), percent)

    return _compared(_stored(_compared(pairs, sets, "bitmap", may_be)), sets, "elements", are).checkpoint()


def join_similar(
    docs: DataFrame, percent: int = 85, text: str = "text", id_column: str = "doc_id", elements: float | None = None
) -> DataFrame:
    """``id_column``, ``n_shingles`` and ``component_id``, the least id that links reach, of each whole text.

    Words are parted by ASCII white space and A-Z count as a-z. A text's set are its
    distinct sequences of four words; with fewer words it is all of them as one. Two texts
    are linked if their sets' intersection is ``percent`` of their union at least. No link
    is missed. A null or empty text, or one without words, is alone. Rows without an id
    are alone too, and have a null component. Rows with the same id are one document:
    what is linked with one of them is linked with all. Other columns are ignored.

    elements: how many elements a signature covers on average. More of them make unrelated
    sets meet less often, but take more signatures; by default they grow with the logarithm
    of the number of texts.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text).alias("text"))
    contents = _each_set(texts, "doc long, n long, total long, other long", _content).checkpoint()
    if elements is None:
        elements = max(4.0, log(max(1, contents.count())) / 2 - 0.7)

    def sign(sets: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        found, rows = _signatures(sets, bounds, percent, elements)
        found = found[np.argsort(rows, kind="stable")].view(np.int64)
        offsets = np.append(0, np.cumsum(np.bincount(rows, minlength=len(bounds) - 1))).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(found))]

    firsts = contents.where("doc is not null and n > 0").groupBy("n", "total", "other").agg(F.min("doc").alias("node"))
    signed = _each_set(texts.where("doc is not null"), "doc long, signatures array<long>", sign)
    shared = _shared_signatures(signed, firsts.select(F.col("node").alias("doc"))).checkpoint()
    free_finished(docs.sparkSession, wait=True)  # the shuffle of all signatures, before texts and sets take their place

    # Only sets that share a signature are looked at again.
    others = shared.where("doc != pivot")
    wanted = _stored(others.select(F.explode(F.array("doc", "pivot")).alias("doc")).distinct())
    describe = lambda sets, bounds: [
        pa.array(np.diff(bounds)),
        *_bitmaps(sets, bounds),
        _binary([sets[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]),
    ]
    schema = "doc long, n long, sketch binary, bitmap binary, elements binary"
    # The merge join deals the texts by id, and so each task writes only few buckets.
    table = _bucketed(_each_set(texts.join(wanted.hint("merge"), "doc", "left_semi"), schema, describe))
    sets = docs.sparkSession.table(table)
    sketches = sets.select("doc", "n", "sketch")

    # First each set with the pivot that it shares most signatures with, then the nearest set
    # of another group in each bucket, then whatever is still in different groups.
    stars = others.groupBy("doc", "pivot").agg(F.sum("times").alias("times"))
    stars = stars.groupBy("doc").agg(F.max_by("pivot", F.struct("times", "pivot")).alias("b")).select(F.col("doc").alias("a"), "b")
    links = _confirmed(_stored(stars), sets, percent)
    near = _stored(_candidates(shared, connected(links), sketches, percent, nearest=True))
    links = links.union(_confirmed(near, sets, percent))
    rest = _candidates(shared, connected(links), sketches, percent, nearest=False).join(near, ["a", "b"], "left_anti")
    links = links.union(_confirmed(_stored(rest), sets, percent))
    docs.sparkSession.sql(f"DROP TABLE {table}")
    components = connected(links).select(F.col("doc").alias("node"), "component")

    rows = contents.join(firsts, ["n", "total", "other"], "left").join(components, "node", "left")
    component = F.when(F.col("doc").isNotNull(), F.coalesce("component", "node", "doc"))
    return rows.select(F.col("doc").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The groups of similar documents of ``root``."""
    return join_similar(spark.read.parquet(f"{root}/documents.parquet"))
