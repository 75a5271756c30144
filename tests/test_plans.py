"""Plan shape and join-strategy checks."""

from __future__ import annotations

import pytest
from table_checks import assert_same_rows, rows_of_spark
from pyspark.sql import functions as F

from posflow.operators import identity, joins, masters, reports, sales
from posflow.plans import masters as M
from posflow.plans import sales as P
from posflow.tables import CATALOG, SALES_FACT, read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_scan_pushes_the_date_range_and_prunes_columns(spark, sf001):
    plan = plan_of(P.summary_newest_first_report(spark, sf001))
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "GreaterThanOrEqual(purchase_date,20250322)" in scan
    assert "ReadSchema: struct<purchase_date:string,purchase_time:string,amount:decimal(38,9)>" in scan


def test_summary_over_the_fact_prunes_day_partitions(spark, sf001):
    fact = P.sales_fact_table(spark, sf001)
    plan = plan_of(sales.daily_summary(fact, "2025-04-01"))
    assert "PartitionFilters: [isnotnull(purchase_date" in plan and "2025-03-21" in plan


@pytest.mark.parametrize(
    "job",
    [P.wide_sales_table, P.monthly_sales_by_item_division_report, M.remapped_sales, M.deduped_members, P.receipt_totals_report],
)
def test_no_python_udf_or_cartesian_product(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_salted_join_equals_plain_join(spark, sf001, monkeypatch):
    """Force the shuffle path with a salted hot key and compare with a plain join."""
    st = read_table(spark, sf001, "pos_lines")
    links = identity.advance_id_links(M.greatest_links(spark, sf001))
    expected = rows_of_spark(identity.remap_members(st, links))
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(joins, "HOT_KEY_SHARE", 0.05)
    hot = joins.hot_keys(st, "member", share=0.05)
    assert "0000000000" in hot
    nxt = identity.next_ids(links).select(F.col("old_id").alias("__l_old"), F.col("new_id").alias("__l_new"))
    salted = joins.join_dimension(st, nxt, [("member", "__l_old")], salt_from=identity.SALES_SALT, max_broadcast_rows=0)
    assert "__salt" in plan_of(salted) and "explode" in plan_of(salted)
    got = salted.select(*[F.coalesce("__l_new", "member").alias("member") if c == "member" else F.col(c) for c in st.columns])
    assert_same_rows(rows_of_spark(got), expected)


def test_salted_wide_table_equals_broadcast_wide_table(spark, sf001):
    fact = sales.build_sales(read_table(spark, sf001, "pos_lines"))
    dims = P._dims(spark, sf001)
    expected = rows_of_spark(sales.denormalize_sales(fact, **dims))
    f = fact.select(F.col("member").alias("f_member"), "amount", "posnumber", "sheetnumber", "purchase_timestamp")
    m = dims["members"].drop("dummy")
    salted = joins.salted_join(
        f, m, [("f_member", "member_code")], "left", ["0000000000"], ["purchase_timestamp", "posnumber", "sheetnumber", "amount"]
    )
    plain = f.join(m, f["f_member"] == m["member_code"], "left")
    assert_same_rows(rows_of_spark(salted), rows_of_spark(plain))
    assert len(expected) >= fact.count()


def test_dedupe_has_partial_group_limit_before_the_shuffle(spark, sf001):
    plan = plan_of(masters.dedupe_products(masters.staged_products(read_table(spark, sf001, "product_feed"))))
    exchange_at = plan.index("Exchange hashpartitioning")
    assert "WindowGroupLimit" in plan[exchange_at:]


def test_wide_table_through_shuffle_joins_equals_broadcast_joins(spark, sf001, monkeypatch):
    """With no side small enough to broadcast, every join takes the shuffle
    path (salting the hot members and products) and the rows stay the same."""
    fact = sales.build_sales(read_table(spark, sf001, "pos_lines"))
    dims = P._dims(spark, sf001)
    expected = rows_of_spark(sales.denormalize_sales(fact, **dims))
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(joins, "HOT_KEY_SHARE", 0.02)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wide = sales.denormalize_sales(fact, **dims)
        plan = plan_of(wide)
        assert "BroadcastHashJoin" not in plan and "__salt" in plan
        assert_same_rows(rows_of_spark(wide), expected)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_wide_table_brings_days_together_before_small_tables_join(spark):
    names = {"members": "member", "products": "jan", "offices": "office", "items": "item", "makers": "maker", "brands": "brand", "soo": "SOO_item"}
    schemas = {side: CATALOG[name][0] for side, name in names.items()}
    dims = {side: spark.createDataFrame([], schema) for side, schema in schemas.items()}
    plan = plan_of(sales.denormalize_sales(spark.createDataFrame([], SALES_FACT), **dims, cluster_by="purchase_date"))
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan
    assert plan.index("Exchange hashpartitioning(purchase_date") > plan.index("BroadcastHashJoin [f_office")


def test_products_of_a_receipt_are_paired_without_joining_receipts(spark, sf001):
    pairs = plan_of(reports.products_bought_together(read_table(spark, sf001, "pos_lines")))
    assert not [x for x in pairs.splitlines() if "Join" in x and "sheetnumber" in x]


def test_codes_are_dealt_out_before_they_are_counted(spark, sf001):
    unmatched = reports.unmatched_dimension_keys(*(read_table(spark, sf001, x) for x in ("pos_lines", "member_master", "product_master", "offices")))
    assert plan_of(unmatched).count("REBALANCE_PARTITIONS_BY_COL") == 2


def test_repeated_lines_are_shuffled_once(spark, sf001):
    lines = reports.duplicate_sales_lines(read_table(spark, sf001, "pos_lines"))
    assert plan_of(lines).count("Exchange ") == 1


def test_member_codes_are_dealt_out_before_their_spelling_is_checked(spark, sf001):
    names = {x.split(".")[0] for columns in reports.CODE_COLUMNS.values() for x in columns} | {"offices", "new_codes"}
    found = reports.master_code_hygiene({name: read_table(spark, sf001, name) for name in names})
    dealt = [x for x in plan_of(found).splitlines() if "REPARTITION_BY_NUM" in x]
    # The members of sales lines and of lines keyed by hand.
    assert len([x for x in dealt if "hashpartitioning(member#" in x]) == 2
