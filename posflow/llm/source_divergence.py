"""How far the wording of each source lies from the others of its language, and which terms set it apart.

A CountVectorizer per language turns its documents into sparse vectors over the terms
that enough of them use. Their sums by source give smoothed term shares, in billionths;
two sources are compared on the terms that at least one of them uses, and the rest is
added in one step. All arithmetic is on integers, so results are exact.
"""

from __future__ import annotations

import string

import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posflow.workspace import checkpoint_root

# What parts terms: every ASCII character but the letters.
NO_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
# A blank is in no term. Counted as one, it keeps the vocabulary of a small language from being empty.
FILLER = " "
MOST_TERMS = 2**31 - 1


def _terms(text: Column) -> Column:
    ascii_only = F.octet_length(text) == F.char_length(text)
    # lower() would also change letters beyond A-Z, but for ASCII texts it's the faster way.
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.array_remove(F.split(lowered, NO_TERM), "")


def _language_counts(texts: DataFrame, min_documents: int) -> tuple[DataFrame, int]:
    """``source``, ``term`` and ``n``, its occurrences there, of one language; and the size of its vocabulary."""
    spark = texts.sparkSession
    terms = texts.select("source", _terms(F.col("text")).alias("terms"))
    filler = spark.range(min_documents).select(F.lit("").alias("source"), F.array(F.lit(FILLER)).alias("terms"))
    vectorizer = CountVectorizer(inputCol="terms", outputCol="vector", minDF=min_documents, vocabSize=MOST_TERMS)
    model = vectorizer.fit(terms.union(filler))
    names = model.vocabulary
    vocabulary = spark.createDataFrame(pa.table({"at": pa.array(range(len(names)), pa.int32()), "term": names}))
    vectors = model.transform(terms).select("source", F.unwrap_udt("vector").alias("vector"))
    entries = vectors.select("source", F.explode(F.arrays_zip("vector.indices", "vector.values")).alias("entry"))
    sums = entries.groupBy("source", F.col("entry.indices").alias("at")).agg(
        F.sum(F.col("entry.values").cast("long")).alias("n")
    )
    return sums.join(vocabulary, "at").select("source", "term", "n").checkpoint(), len(names) - 1


def _share(n: Column | str, total: str, kept: str) -> Column:
    """The smoothed share, in billionths, of a term with ``n`` of ``total`` occurrences over ``kept`` terms."""
    n = F.col(n) if isinstance(n, str) else n
    parts = F.lit(10**9).cast("decimal(10,0)") * (n + 2).cast("decimal(19,0)")
    return F.call_function("div", parts, (F.col(total) + 2 * F.col(kept)).cast("decimal(19,0)")) + 1


def _distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _ranked(rows: DataFrame, part: str, most: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = rows.withColumn("rank", F.row_number().over(order))
    if most is not None:
        ranked = ranked.where(F.col("rank") <= most)
    return ranked.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")


def audit_sources(docs: DataFrame, min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1 per source and part).

    Part ``pair`` has a row for each other source of the language, the most different
    first; part ``term`` the ``top_terms`` terms that the source uses more than its
    language does. Terms are runs of letters, A-Z counting as a-z; a language keeps those
    in at least ``min_documents`` of its documents. Null texts, languages and sources
    count as empty strings; repeated rows count as often as they occur. Ties are ordered
    by item. A source without kept terms is compared all the same; in a language that
    keeps none, all sources are alike. Other columns are ignored, and an empty table
    gives no rows.

    Each language takes a pass of its own, so that only one vocabulary is held at a time.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    groups = rows.select("lang", "source").distinct().checkpoint()
    counts = spark.createDataFrame([], "lang string, source string, term string, n long")
    sizes = []
    for (lang,) in groups.select("lang").distinct().collect():
        found, kept = _language_counts(rows.where(F.col("lang") == lang), min_documents)
        counts = counts.union(found.select(F.lit(lang).alias("lang"), "source", "term", "n"))
        sizes.append((lang, kept))
    sizes = spark.createDataFrame(sizes, "lang string, kept long")

    totals = groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    totals = totals.join(sizes, "lang").withColumn("total", F.coalesce("total", F.lit(0)))
    # Only used with kept > 0; the share of a term that the source doesn't use.
    totals = totals.withColumn("p0", F.when(F.col("kept") > 0, _share(F.lit(0), "total", "kept")).otherwise(1))
    totals = totals.checkpoint()
    shares = counts.join(totals, ["lang", "source"]).select(
        "lang", "source", "term", "n", "p0", _share("n", "total", "kept").alias("p")
    )
    return _ranked(_source_pairs(shares, totals), "pair").union(
        _ranked(_telling_terms(shares, counts, sizes), "term", top_terms)
    )


def _source_pairs(shares: DataFrame, totals: DataFrame) -> DataFrame:
    """The summed distance of each two sources of a language, from the terms that they use.

    Were no term used by both, each source's terms would meet the other's share of an
    unused term. Terms with equal shares are then alike, so their number is enough.
    What this gets wrong for the terms that both use is set right term by term.
    """
    other = lambda df, *names: df.select("lang", *(F.col(c).alias(f"other_{c}") for c in names))
    levels = shares.groupBy("lang", "source", "p0", "p").agg(F.count("*").alias("terms"))
    one_sided = levels.join(other(totals, "source", "p0"), "lang").where("source != other_source").select(
        "lang",
        F.least("source", "other_source").alias("a"),
        F.greatest("source", "other_source").alias("b"),
        (F.col("terms") * (_distance("p", "other_p0") - _distance("p0", "other_p0"))).alias("value"),
    )
    right = shares.select("lang", "term", *(F.col(c).alias(f"other_{c}") for c in ("source", "p0", "p")))
    both = shares.join(right, ["lang", "term"]).where("source < other_source").select(
        "lang",
        F.col("source").alias("a"),
        F.col("other_source").alias("b"),
        (
            _distance("p", "other_p") - _distance("p", "other_p0") - _distance("p0", "other_p") + _distance("p0", "other_p0")
        ).alias("value"),
    )
    unused = totals.join(other(totals, "source", "p0"), "lang").where("source < other_source").select(
        "lang", F.col("source").alias("a"), F.col("other_source").alias("b"), (F.col("kept") * _distance("p0", "other_p0")).alias("value")
    )
    pairs = unused.unionAll(one_sided).unionAll(both).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    # Both directions from one row; each pair was summed once.
    sides = F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("item")),
    )
    return pairs.select("lang", F.explode(sides).alias("side"), "value").select("lang", "side.*", "value")


def _telling_terms(shares: DataFrame, counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """The distance of each term that a source uses more than its language does."""
    by_term = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    whole = counts.groupBy("lang").agg(F.sum("n").alias("total")).join(sizes, "lang")
    usual = by_term.join(whole, "lang").select("lang", "term", _share("n", "total", "kept").alias("q"))
    more = shares.join(usual, ["lang", "term"]).where("p > q")
    return more.select("lang", "source", F.col("term").alias("item"), _distance("p", "q").alias("value"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all documents of ``root``."""
    return audit_sources(spark.read.parquet(f"{root}/documents.parquet"))
