"""Groups of near-duplicate texts: MinHash bands find candidates, odd sketches sift them.

A text's set is its distinct five-word sequences. Its MinHash samples are banded,
and folded into a parity bitmap: the bits in which two bitmaps differ estimate how
many samples differ, and so how similar the sets are. Pairs that the estimate
leaves are confirmed on the full sets. Texts with equal sets are one node, each
band's texts are first compared with one of them, and only texts that are still in
different groups after that are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posflow.llm.shingles import connected, shingle_sets, similar
from posflow.llm.texts import blocks, column, mix
from posflow.workspace import checkpoint_root

SHINGLE = 5
BANDS, BAND_ROWS = 32, 4
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 512
_FACTORS = np.random.default_rng(17).integers(1, 2**64, size=SAMPLES, dtype=np.uint64) | np.uint64(1)


def _signatures(sets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band hashes and odd sketches of the rows; their sets must not be empty."""
    samples = np.stack([np.minimum.reduceat(sets * factor, bounds[:-1]) for factor in _FACTORS], axis=1)
    samples = mix(samples + np.arange(SAMPLES, dtype=np.uint64))
    bands = np.zeros((len(samples), BANDS), dtype=np.uint64)
    for k in range(BAND_ROWS):
        bands = mix(bands * np.uint64(3) + samples[:, k::BAND_ROWS])
    bits = np.zeros((len(samples), SKETCH_BITS), dtype=np.uint8)
    np.bitwise_xor.at(bits, (np.arange(len(samples))[:, None], (samples % np.uint64(SKETCH_BITS)).astype(int)), 1)
    return bands, np.packbits(bits, axis=1)


def _most_different(similarity: float, risk: float = 1e-6) -> int:
    """The differing sketch bits that two sets of this similarity exceed with a chance of ``risk`` at most.

    Counts both how many samples may differ and how many of their bits may cancel out.
    """
    bits = np.arange(SKETCH_BITS + 1)
    chance = np.zeros(SKETCH_BITS + 1)
    odd = (bits == 0).astype(float)  # the chance of each number of odd bits
    for differing in range(SAMPLES + 1):
        chance += comb(SAMPLES, differing) * (1 - similarity) ** differing * similarity ** (SAMPLES - differing) * odd
        for _ in range(2):  # each differing sample flips a bit on both sides
            more, fewer = odd * (SKETCH_BITS - bits) / SKETCH_BITS, odd * bits / SKETCH_BITS
            odd = np.append(0, more[:-1]) + np.append(fewer[1:], 0)
    return int(np.flatnonzero(np.cumsum(chance[::-1])[::-1] > risk)[-1])


def _binary(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1] * rows.itemsize
    return pa.array(np.ascontiguousarray(rows).view(f"V{width}").ravel().tolist(), pa.binary())


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(column(batch, "text")):
            sets, bounds = shingle_sets(block, SHINGLE)
            full = np.flatnonzero(np.diff(bounds))
            if not len(full):
                continue
            bands, sketches = _signatures(sets, np.append(bounds[full], len(sets)))
            total = np.add.reduceat(mix(sets), bounds[full])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(full + block.first)),
                    pa.array(np.diff(bounds)[full]),
                    pa.array(total.view(np.int64)),
                    pa.array(np.bitwise_xor.reduceat(sets, bounds[full]).view(np.int64)),
                    pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())),
                    _binary(sketches),
                ],
                names=["doc", "n", "total", "parity", "bands", "sketch"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(column(batch, "text")):
            sets, bounds = shingle_sets(block, SHINGLE)
            content = [sets[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            keys = batch.column(0).slice(block.first, block.rows)
            yield pa.RecordBatch.from_arrays([keys, pa.array(content, pa.binary())], names=["doc", "shingles"])


def _bucket_links(most: int, similarity: float):
    """Links between texts of a bucket that are still in different groups.

    Each text outside the largest group is compared with those of other groups, the
    most similar sketches first, until it is linked with them or none is near enough.
    Two texts that share several bands are compared in the first of them.
    """
    percent = round(100 * similarity)

    def run(table: pa.Table) -> pa.Table:
        docs, groups = table["doc"].to_numpy(), table["component"].to_numpy().copy()
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(docs), -1)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(len(docs), BANDS)
        own = int((bands[0] == table["band"][0].as_py()).argmax())
        names, sizes = np.unique(groups, return_counts=True)
        links = []
        for row in np.flatnonzero(groups != names[sizes.argmax()]).tolist():
            differ = np.bitwise_count(sketches ^ sketches[row]).sum(axis=1)
            near = np.flatnonzero((differ <= most) & (groups != groups[row]))
            near = near[(bands[near] == bands[row]).argmax(axis=1) == own]
            for other in near[np.argsort(differ[near], kind="stable")].tolist():
                if groups[other] != groups[row] and similar(sets[row], sets[other], percent):
                    links.append((docs[row], docs[other]))
                    groups[groups == groups[row]] = groups[other]
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return run


def _confirm(similarity: float):
    percent = round(100 * similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(batch.num_rows, dtype=bool)
            for k, pair in enumerate(zip(column(batch, "left"), column(batch, "right"), strict=True)):
                linked[k] = similar(*(np.frombuffer(x.as_buffer(), np.uint64) for x in pair), percent)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return run


def near_duplicates(docs: DataFrame, similarity: float = 0.75, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``id_column``, ``n_shingles``, ``component_id`` (the least id of its group) and ``kept`` of each whole text.

    Words are parted by ASCII white space and A-Z count as a-z. Two texts are linked if
    their sets' intersection is ``similarity`` of their union at least; groups are what
    links connect. A text with fewer than five words has all of them as its only
    sequence; one without words is alone. Ids must be unique; a row without one is alone.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("doc"), F.col(text).alias("text"))
    signed = rows.where("doc is not null").mapInArrow(
        _sign, "doc long, n long, total long, parity long, bands array<long>, sketch binary"
    ).checkpoint()
    content = ["n", "total", "parity"]
    nodes = signed.groupBy(*content).agg(F.min("doc").alias("node"))
    members = signed.select("doc", *content).join(nodes, content).select("doc", "n", "node")
    banded = signed.join(nodes.select(F.col("node").alias("doc")), "doc", "left_semi").select(
        "doc", F.explode("bands").alias("band")
    )
    shared = banded.groupBy("band").agg(F.min("doc").alias("pivot"), F.count("*").alias("size")).where("size > 1")
    buckets = banded.join(shared, "band").checkpoint()
    most = _most_different(similarity)

    wanted = buckets.select("doc").distinct()
    sets = rows.join(wanted, "doc", "left_semi").mapInArrow(_sets, "doc long, shingles binary").checkpoint()

    def confirmed(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("left"))
        right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("right"))
        return pairs.join(right, "b").join(left, "a").mapInArrow(_confirm(similarity), "a long, b long")

    sketches = signed.select("doc", "sketch")
    others = signed.select(F.col("doc").alias("pivot"), F.col("sketch").alias("other"))
    stars = buckets.where("doc != pivot").select("pivot", "doc").distinct().join(sketches, "doc").join(others, "pivot")
    links = confirmed(_near(stars, most)).checkpoint()
    grouped = buckets.where("size > 2").join(connected(links), "doc", "left").withColumn(
        "component", F.coalesce("component", "doc")
    )
    mixed = grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    undecided = grouped.join(mixed.where("low < high"), "band").select("band", "doc", "component")
    content = undecided.join(signed.select("doc", "sketch", "bands"), "doc").join(sets, "doc")
    links = links.union(content.groupBy("band").applyInArrow(_bucket_links(most, similarity), "a long, b long"))
    components = connected(links).select(F.col("doc").alias("node"), "component")
    found = members.join(components, "node", "left").select("doc", "n", F.coalesce("component", "node").alias("component"))
    return rows.select("doc").join(found, "doc", "left").select(
        F.col("doc").alias(id_column),
        F.coalesce("n", F.lit(0)).alias("n_shingles"),
        F.coalesce("component", "doc").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc"), F.lit(True)).alias("kept"),
    )


def _near(stars: DataFrame, most: int) -> DataFrame:
    """The pairs of a text and its bucket's pivot whose sketches differ in few enough bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, other = (np.frombuffer(b"".join(column(batch, x).to_pylist()), np.uint64) for x in ("sketch", "other"))
            differ = np.bitwise_count(own ^ other).reshape(batch.num_rows, -1).sum(axis=1)
            near = batch.filter(pa.array(differ <= most))
            yield pa.RecordBatch.from_arrays([column(near, "pivot"), column(near, "doc")], names=["a", "b"])

    return stars.mapInArrow(run, "a long, b long")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate groups of all documents of ``root``."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
