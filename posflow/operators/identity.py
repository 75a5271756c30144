"""Member-ID reissue links: rebuild, keep the greatest new ID, advance one
hop, remap sales, and resolve chains to their end.

Links are directed edges ``old_id -> new_id`` between text IDs, compared by
code point (so ``'9'`` beats ``'10'``). After keeping the greatest new ID per
old ID, every old ID has exactly one next ID (copies differing only in
``dummy`` share it), which makes the link table a functional graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posflow.feeds import FEEDS
from posflow.operators.joins import broadcast_if_small, join_dimension
from posflow.operators.validation import good_rows
from posflow.workspace import cut_lineage

LINK_COLUMNS = ["old_id", "new_id", "dummy"]
# Links are two short codes a row, so more of them are broadcast than of other tables.
BROADCAST_LINKS = 2_000_000
SALES_SALT = ["purchase_date", "purchase_time", "posnumber", "sheetnumber", "jan_code"]


def staged_links(link_lines: DataFrame) -> DataFrame:
    """Good link lines: ``old_id``, ``new_id`` and ``dummy`` all present."""
    return good_rows(link_lines, FEEDS["old_new_id"])


def distinct_id_links(links: DataFrame) -> DataFrame:
    """DISTINCT over all three columns; copies differing in ``dummy`` both stay."""
    return links.select(*LINK_COLUMNS).distinct()


def keep_greatest_new_id(links: DataFrame) -> DataFrame:
    """Keep the links whose ``new_id`` is the greatest (text order) for their ``old_id``.

    A grouped max and a semi join on both columns instead of a theta self
    join: ties all survive, and a hot ``old_id`` is spread by ``new_id``.
    """
    greatest = links.groupBy("old_id").agg(F.max("new_id").alias("new_id"))
    return links.join(greatest, ["old_id", "new_id"], "left_semi")


def next_ids(links: DataFrame) -> DataFrame:
    """One ``(old_id, new_id)`` row per old ID of a link table after ``keep_greatest_new_id``."""
    return links.select("old_id", "new_id").distinct()


def advance_id_links(links: DataFrame, with_flag: bool = False) -> DataFrame:
    """Move each link's ``new_id`` one hop when it is itself an ``old_id``.

    Judged on the links as they were before this step: one hop, not a
    closure. ``moved`` (with ``with_flag``) tells whether the new ID changed.
    """
    nxt = next_ids(links).select(F.col("old_id").alias("__b_old"), F.col("new_id").alias("__b_new"))
    nxt = broadcast_if_small(nxt)
    j = links.join(nxt, links["new_id"] == nxt["__b_old"], "left")
    new = F.coalesce(F.col("__b_new"), F.col("new_id"))
    cols = [F.col("old_id"), new.alias("new_id"), F.col("dummy")]
    if with_flag:
        cols.append((new != F.col("new_id")).alias("moved"))
    return j.select(*cols)


def remap_members(staging: DataFrame, links: DataFrame, with_flag: bool = False) -> DataFrame:
    """Replace ``member`` by the ``new_id`` of the link whose ``old_id`` equals it.

    The link side is broadcast when small; otherwise hot members (the walk-in
    guest code) are salted across tasks. Row count and amounts are unchanged.
    """
    nxt = next_ids(links).select(F.col("old_id").alias("__l_old"), F.col("new_id").alias("__l_new"))
    cols = staging.columns
    j = join_dimension(staging, nxt, [("member", "__l_old")], salt_from=SALES_SALT, max_broadcast_rows=BROADCAST_LINKS)
    new = F.coalesce(F.col("__l_new"), F.col("member"))
    out = [new.alias("member") if c == "member" else F.col(c) for c in cols]
    if with_flag:
        out.append((new != F.col("member")).alias("member_changed"))
    return j.select(*out)


def ambiguous_matches(links: DataFrame, staging: DataFrame) -> DataFrame:
    """Old IDs with several link rows that some sale or another link points at."""
    amb = links.groupBy("old_id").agg(F.count(F.lit(1)).alias("link_rows")).where(F.col("link_rows") > 1)
    amb = broadcast_if_small(amb)
    sales = (
        staging.select(F.col("member").alias("old_id"))
        .join(amb.select("old_id"), "old_id", "left_semi")
        .groupBy("old_id")
        .agg(F.count(F.lit(1)).alias("sales_lines"))
    )
    refs = links.groupBy(F.col("new_id").alias("old_id")).agg(F.count(F.lit(1)).alias("link_refs"))
    out = amb.join(sales, "old_id", "left").join(refs, "old_id", "left")
    out = out.select(
        "old_id",
        "link_rows",
        F.coalesce("sales_lines", F.lit(0)).cast("bigint").alias("sales_lines"),
        F.coalesce("link_refs", F.lit(0)).cast("bigint").alias("link_refs"),
    )
    return out.where((F.col("sales_lines") > 0) | (F.col("link_refs") > 0))


def remap_change_report(staging: DataFrame, links: DataFrame) -> DataFrame:
    """Per remapped member: its new ID, lines and amount (aggregated before the join)."""
    per_member = staging.groupBy("member").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"))
    nxt = broadcast_if_small(next_ids(links))
    j = per_member.join(nxt, per_member["member"] == nxt["old_id"], "inner")
    return j.select(
        F.col("member").alias("member_before"), F.col("new_id").alias("member_after"), "lines", "amount"
    )


def retired_ids_in_master(members: DataFrame, links: DataFrame) -> DataFrame:
    """Master codes that are some link's ``old_id``, with the ID they remap to."""
    nxt = broadcast_if_small(next_ids(links))
    m = members.select("member_code")
    return m.join(nxt, m["member_code"] == nxt["old_id"], "inner").select("member_code", "new_id")


def id_link_closure(links: DataFrame) -> DataFrame:
    """Resolve each old ID to where repeated one-hop advances converge.

    Pointer doubling over the functional graph: after round k every node
    holds ``ptr = f^(2^k)(x)`` and ``mx``, the greatest ID among the 2^k
    nodes from ``x``. IDs that are no link's ``old_id`` are terminals and
    point to themselves. Iteration stops once no node newly reached a
    terminal and 2^k covers every node still pointing into a cycle; then a
    node's answer is ``mx`` of its pointer: the terminal, or the greatest ID
    on the cycle it reaches. Each round is checkpointed to the shared
    checkpoint folder, so lineage stays one round deep.
    """
    nxt = next_ids(links).select(F.col("old_id").alias("x"), F.col("new_id").alias("y"))
    sources = nxt.select("x")
    targets = nxt.select(F.col("y").alias("x")).distinct()
    terminals = targets.join(sources, "x", "left_anti")
    term_flag = terminals.select("x", F.lit(True).alias("is_term"))
    seeded = nxt.join(term_flag.withColumnRenamed("x", "y"), "y", "left")
    state = seeded.select(
        "x",
        F.col("y").alias("ptr"),
        F.col("x").alias("mx"),
        F.coalesce("is_term", F.lit(False)).alias("pt"),
    ).unionByName(terminals.select("x", F.col("x").alias("ptr"), F.col("x").alias("mx"), F.lit(True).alias("pt")))
    state = cut_lineage(state)
    open_prev = state.where(~F.col("pt")).count()
    k = 0
    while open_prev > 0:
        k += 1
        other = state.select(
            F.col("x").alias("x2"), F.col("ptr").alias("ptr2"), F.col("mx").alias("mx2"), F.col("pt").alias("pt2")
        )
        j = join_dimension(state, other, [("ptr", "x2")], how="inner", salt_from=["x"])
        state = cut_lineage(
            j.select("x", F.col("ptr2").alias("ptr"), F.greatest("mx", "mx2").alias("mx"), F.col("pt2").alias("pt"))
        )
        open_now = state.where(~F.col("pt")).count()
        if open_now == 0 or (open_now == open_prev and 2**k >= open_now):
            break
        open_prev = open_now
    other = state.select(F.col("x").alias("x2"), F.col("mx").alias("mx2"))
    j = join_dimension(state.join(sources, "x", "left_semi"), other, [("ptr", "x2")], how="inner", salt_from=["x"])
    return j.select(F.col("x").alias("old_id"), F.col("mx2").alias("final_id"), (~F.col("pt")).alias("in_cycle"))


def second_run_moves(staging: DataFrame, links: DataFrame) -> DataFrame:
    """Members that one more nightly run would move again, with their lines and amount.

    A run remaps ``member`` once through the stored links; the next run, with
    links rebuilt from the same staging, remaps the result once more. Sales
    are aggregated per member before either lookup, and both lookups use the
    small link side.
    """
    nxt = broadcast_if_small(next_ids(links))
    per_member = staging.groupBy("member").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"))
    first = per_member.join(nxt, per_member["member"] == nxt["old_id"], "left").select(
        F.coalesce("new_id", "member").alias("member_after_one_run"), "lines", "amount"
    )
    first = first.groupBy("member_after_one_run").agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount"))
    second = first.join(nxt, first["member_after_one_run"] == nxt["old_id"], "inner")
    return second.where(F.col("new_id") != F.col("member_after_one_run")).select(
        "member_after_one_run", F.col("new_id").alias("member_after_two_runs"), "lines", "amount"
    )
