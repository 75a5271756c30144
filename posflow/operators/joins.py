"""Join strategies for a large fact side against dimension-like tables.

Two rules keep joins safe at scale:

- A side is broadcast only after its row count is checked against a bound.
- A shuffle join whose fact side has hot keys (the walk-in guest member holds
  about a tenth of all sales; a single key may hold far more) spreads each hot
  key over several tasks with a deterministic salt, replicating only the
  matching dimension rows. No fact row is dropped or sampled away: sampling is
  used only to find which keys are hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension sides up to this many rows are broadcast.
BROADCAST_MAX_ROWS = 200_000
# A key is hot when it holds at least this share of a sample of the fact side.
HOT_KEY_SHARE = 0.01
HOT_KEY_SAMPLE = 0.02
SALT_BUCKETS = 32

_SALT = "__salt"


def rows_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when its size is proven small, else ``df`` unchanged."""
    return F.broadcast(df) if rows_at_most(df, max_rows) else df


def hot_keys(
    df: DataFrame,
    key: str,
    share: float = HOT_KEY_SHARE,
    fraction: float = HOT_KEY_SAMPLE,
    seed: int = 7,
) -> list:
    """Keys holding at least ``share`` of a Bernoulli sample of ``df``.

    At most ``1 / share`` keys can qualify, so the collected list is bounded.
    """
    sample = df.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    counts = sample.groupBy(key).count()
    total = counts.agg(F.sum("count").alias("n")).collect()[0]["n"] or 0
    if total == 0:
        return []
    limit = max(1, int(1 / share))
    rows = counts.where(F.col("count") >= F.lit(share * total)).orderBy(F.desc("count")).limit(limit).collect()
    return [r[key] for r in rows]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[tuple[str, str]],
    how: str,
    hot: list,
    salt_from: Sequence[str],
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Equi-join where hot values of the first left key are split over buckets.

    Left rows with a hot key get a salt from a hash of ``salt_from`` columns
    (deterministic, so a recomputed task routes rows the same way); matching
    right rows are replicated once per salt value.
    """
    lkey, rkey = on[0]
    cond: Column | None = None
    if hot:
        is_hot_l = F.col(lkey).isin(hot)
        is_hot_r = F.col(rkey).isin(hot)
        left = left.withColumn(
            _SALT, F.when(is_hot_l, F.pmod(F.xxhash64(*salt_from), F.lit(buckets))).otherwise(F.lit(0)).cast("int")
        )
        right = right.withColumn(
            _SALT,
            F.explode(F.when(is_hot_r, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))),
        ).withColumnRenamed(_SALT, _SALT + "_r")
        cond = left[_SALT] == right[_SALT + "_r"]
    for lk, rk in on:
        c = left[lk] == right[rk]
        cond = c if cond is None else cond & c
    out = left.join(right, cond, how)
    if hot:
        out = out.drop(_SALT, _SALT + "_r")
    return out


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[str, str]],
    how: str = "left",
    salt_from: Sequence[str] | None = None,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Join a fact to a dimension: broadcast when small, else salt hot keys.

    ``max_broadcast_rows`` defaults to the module's ``BROADCAST_MAX_ROWS``.
    """
    cond = None
    limit = BROADCAST_MAX_ROWS if max_broadcast_rows is None else max_broadcast_rows
    if rows_at_most(dim, limit):
        b = F.broadcast(dim)
        for lk, rk in on:
            c = fact[lk] == b[rk]
            cond = c if cond is None else cond & c
        return fact.join(b, cond, how)
    hot = hot_keys(fact, on[0][0], share=HOT_KEY_SHARE) if salt_from else []
    return salted_join(fact, dim, on, how, hot, salt_from or [])


def multiple_matches(target: DataFrame, source: DataFrame, target_key: str, source_key: str) -> DataFrame:
    """Keys where a target row would match several source rows, with the match count.

    A SQL ``UPDATE ... FROM`` fails on such keys, while a join silently
    multiplies the target rows; this reports them before anything is written.
    Only the source's repeated keys meet the target; if they are few, they are
    broadcast and the target isn't shuffled by key.
    """
    repeated = (
        source.groupBy(F.col(source_key).alias("key"))
        .agg(F.count(F.lit(1)).alias("matches"))
        .where(F.col("matches") > 1)
    )
    repeated = broadcast_if_small(repeated)
    return target.select(F.col(target_key).alias("key")).join(repeated, "key").distinct()
