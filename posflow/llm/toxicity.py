"""A convolutional text classifier for toxicity.

Words become sums of hashed embeddings (the word and its first bytes, so that
unseen endings share what their stem has learned). Filters over one, two and
three words are max-pooled over the whole text and weighed into a score. The
network is small and is trained in numpy on a bounded sample of labelled rows;
Spark scores all texts with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from posflow.llm.texts import LOWER, NOT_LETTER, Block, blocks, column, hash_ranges, row_of, split_words

BUCKETS = 1 << 15
EMBEDDING = 12
FILTERS = 8
WIDTHS = (1, 2, 3)
STEMS = (4, 6)
THRESHOLD = 0.3


class Features(NamedTuple):
    """Embedding buckets of each word, the first word of each row, and each row's letter frequencies."""

    buckets: np.ndarray
    rows: np.ndarray
    letters: np.ndarray


class Classifier(NamedTuple):
    """The network's weights, and per language its letter frequencies and the logit that separates its texts."""

    weights: dict[str, np.ndarray]
    letters: np.ndarray
    cuts: np.ndarray


def features(block: Block) -> Features:
    block = block._replace(data=LOWER[block.data])
    words = split_words(block, NOT_LETTER)
    hashes = [hash_ranges(block.data, words.start, words.end)]
    hashes += [hash_ranges(block.data, words.start, np.minimum(words.end, words.start + stem)) for stem in STEMS]
    buckets = np.stack([(h + np.uint64(k)) % np.uint64(BUCKETS) for k, h in enumerate(hashes)], axis=1).astype(np.int32)
    of = np.repeat(np.arange(block.rows), np.diff(block.offsets))
    letters = np.bincount(of * 256 + block.data, minlength=256 * block.rows).reshape(-1, 256) * ~NOT_LETTER
    return Features(buckets, words.rows, np.sqrt(letters / np.maximum(1, letters.sum(axis=1, keepdims=True))))


def _pool(weights: dict[str, np.ndarray], x: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The pooled value of each filter for each row, and every filter's values by word."""
    pooled, values = np.zeros((len(rows) - 1, FILTERS * len(WIDTHS)), np.float32), []
    filled = np.flatnonzero(np.diff(rows))
    room = np.repeat(rows[1:], np.diff(rows)) - np.arange(len(x))
    for k, width in enumerate(WIDTHS):
        out = np.zeros((len(x), FILTERS), np.float32)
        inner = len(x) - width + 1
        if inner > 0:
            for j in range(width):
                out[:inner] += x[j : j + inner] @ weights[f"filter{width}"][j]
            out[:inner] += weights[f"bias{width}"]
            out[room < width] = 0
            np.maximum(out, 0, out=out)
        values.append(out)
        if len(filled):
            pooled[filled, k * FILTERS : (k + 1) * FILTERS] = np.maximum.reduceat(out, rows[filled], axis=0)
    return pooled, values


def _embed(weights: dict[str, np.ndarray], buckets: np.ndarray) -> np.ndarray:
    x = weights["embedding"][buckets[:, 0]]
    for k in range(1, buckets.shape[1]):
        x += weights["embedding"][buckets[:, k]]
    return x


def logits(weights: dict[str, np.ndarray], found: Features) -> np.ndarray:
    pooled, _ = _pool(weights, _embed(weights, found.buckets), found.rows)
    return pooled @ weights["out"] + weights["out_bias"][0]


def _gradients(
    weights: dict[str, np.ndarray], found: Features, labels: np.ndarray, toxic_share: float
) -> dict[str, np.ndarray]:
    """Of the log loss in which both labels weigh the same in all."""
    x = _embed(weights, found.buckets)
    pooled, values = _pool(weights, x, found.rows)
    error = (1 / (1 + np.exp(-(pooled @ weights["out"] + weights["out_bias"][0]))) - labels) / len(labels)
    error *= np.where(labels == 1, 0.5 / toxic_share, 0.5 / (1 - toxic_share))
    grads = {"out": pooled.T @ error, "out_bias": np.array([error.sum()])}
    back, of = np.zeros_like(x), row_of(found.rows)
    for k, width in enumerate(WIDTHS):
        own = slice(k * FILTERS, (k + 1) * FILTERS)
        top = (values[k] > 0) & (values[k] == pooled[of, own])
        passed = np.where(top, (error[:, None] * weights["out"][own])[of], 0).astype(np.float32)
        inner = max(0, len(x) - width + 1)
        grads[f"bias{width}"] = passed.sum(axis=0)
        grads[f"filter{width}"] = np.stack([x[j : j + inner].T @ passed[:inner] for j in range(width)])
        for j in range(width):
            back[j : j + inner] += passed[:inner] @ weights[f"filter{width}"][j].T
    used = np.flatnonzero(back.any(axis=1))
    grads["embedding"] = np.zeros_like(weights["embedding"])
    for k in range(found.buckets.shape[1]):
        np.add.at(grads["embedding"], found.buckets[used, k], back[used])
    return grads


def _batches(texts: pa.Array, order: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, Features]]:
    for at in range(0, len(order), size):
        rows = order[at : at + size]
        for block in blocks(texts.take(pa.array(rows))):
            yield rows[block.first : block.first + block.rows], features(block)


def _cut(scores: np.ndarray, labels: np.ndarray) -> float:
    """The logit that separates the labels with the fewest errors; in the middle of the gap it lies in."""
    order = np.argsort(scores, kind="stable")
    scores, labels = scores[order], labels[order]
    errors = np.concatenate([[0], np.cumsum(labels)]) + np.concatenate([np.cumsum((1 - labels)[::-1])[::-1], [0]])
    padded = np.concatenate([[scores[0] - 2], scores, [scores[-1] + 2]])
    middle = (padded[:-1] + padded[1:]) / 2
    best = np.flatnonzero(errors == errors.min())
    return float(middle[best[np.argmax(np.diff(padded)[best])]])


def fit(texts: pa.Array, labels: np.ndarray, languages: np.ndarray, steps: int = 500, batch: int = 32, rate: float = 0.07) -> Classifier:
    """Train on labelled texts, then find a threshold for each language on texts kept from training.

    languages: a name or None for each text; used only to group the texts whose thresholds are calibrated.
    """
    random = np.random.default_rng(5)
    normal = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
    weights = {"embedding": 0.05 * normal(BUCKETS, EMBEDDING), "out": normal(FILTERS * len(WIDTHS)), "out_bias": np.zeros(1)}
    for width in WIDTHS:
        weights |= {f"filter{width}": normal(width, EMBEDDING, FILTERS), f"bias{width}": np.zeros(FILTERS, np.float32)}
    order = random.permutation(len(labels))
    kept, used = np.split(order, [len(order) // 5])
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 0.02, 0.98))
    squares = {k: np.full_like(w, 1e-8) for k, w in weights.items()}
    for _ in range(max(1, round(steps * batch / max(1, len(used))))):
        for rows, found in _batches(texts, random.permutation(used), batch):
            for k, g in _gradients(weights, found, labels[rows], share).items():
                squares[k] += g * g
                weights[k] -= (rate * g / np.sqrt(squares[k])).astype(weights[k].dtype)
    scores, letters = np.zeros(len(labels)), np.zeros((len(labels), 256))
    for rows, found in _batches(texts, order, 256):
        scores[rows], letters[rows] = logits(weights, found), found.letters
    common = _cut(scores[kept], labels[kept]) if len(kept) else 0.0
    means, cuts = [letters.mean(axis=0) if len(labels) else np.zeros(256)], [common]
    for name in sorted({x for x in languages if x is not None}):
        own = kept[languages[kept] == name]
        if len(own):  # a language with too few labels for a threshold of its own keeps the common one
            enough = min(labels[own].sum(), (1 - labels[own]).sum()) >= 10
            means.append(letters[own].mean(axis=0))
            cuts.append(_cut(scores[own], labels[own]) if enough else common)
    if len(means) > 1:
        means, cuts = means[1:], cuts[1:]
    return Classifier(weights, np.array(means), np.array(cuts))


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = 6000, id_column: str = "doc_id") -> Classifier:
    """Train on at most ``max_rows`` labelled documents, half of them toxic if there are enough.

    labels: ``id_column`` and ``toxic`` (0 or 1; null: unlabelled). The sample is the rows
    with the least hashes of their ids, so it doesn't depend on how tables are split.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy(id_column).agg(F.max("toxic").alias("toxic"))
    least = lambda toxic: known.where(F.col("toxic") == toxic).orderBy(F.xxhash64(id_column), id_column).limit(max_rows // 2)
    chosen = F.broadcast(least(0).unionByName(least(1)))
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    rows = docs.select(id_column, F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang")).join(chosen, id_column)
    table = rows.select(id_column, "text", "lang", "toxic").toArrow().sort_by(id_column).combine_chunks()
    texts = table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string())
    texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
    return fit(texts, table["toxic"].to_numpy().astype(np.float64), np.array(table["lang"].to_pylist(), dtype=object))


def score(docs: DataFrame, classifier: Classifier, text: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), ``score`` (0 to 1) and ``predicted`` (1 from THRESHOLD on).

    The language whose letters are most like the text's decides which calibrated
    threshold is moved to THRESHOLD. Whole texts are scored, a null text as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)
    base = np.log(THRESHOLD / (1 - THRESHOLD))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, letters, cuts = shared.value
        for batch in batches:
            for block in blocks(column(batch, "text")):
                found = features(block)
                shift = cuts[(found.letters @ letters.T).argmax(axis=1)]
                scores = 1 / (1 + np.exp(-np.clip(logits(weights, found) - shift + base, -30, 30)))
                rows = batch.column(0).slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays([rows, pa.array(scores, pa.float64())], names=["row", "score"])

    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    scored = rows.mapInArrow(run, StructType([rows.schema["row"], StructField("score", DoubleType())]))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document of ``root``; labels of a quarter of the documents are held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    classifier = learn(docs, spark.read.parquet(f"{root}/labels.parquet").where(~held_out))
    scored = score(docs.select("doc_id", "text", held_out.alias("held_out")), classifier)
    return scored.select("row.doc_id", "row.held_out", "score", "predicted")
