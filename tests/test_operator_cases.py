"""Hand-made rows for the operators' edge cases.

All rows here are made up for the tests: codes, names, amounts and dates are
invented to exercise one behaviour each.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from posflow.feeds import FEEDS
from posflow.operators import identity, masters, runs, sales, validation
from posflow.tables import SALES_STAGING

D = decimal.Decimal


def links_df(spark, pairs, dummy="0"):
    return spark.createDataFrame([(a, b, dummy) for a, b in pairs], "old_id string, new_id string, dummy string")


def as_pairs(df):
    return sorted((r["old_id"], r["new_id"]) for r in df.collect())


def staging_rows(spark, rows):
    """Rows of (purchase_date, purchase_time, member, amount); other columns filled in."""
    data = [
        (d, t, "0001", m, "4900000000001", D(a), D(1), D(0), "01", str(i), "0", "20990101")
        for i, (d, t, m, a) in enumerate(rows)
    ]
    return spark.createDataFrame(data, SALES_STAGING)


# Links ------------------------------------------------------------------


def test_links_one_hop_chain_duplicates_and_ties(spark):
    raw = links_df(spark, [("1", "2"), ("1", "2"), ("2", "3"), ("3", "4"), ("5", "6"), ("5", "7"), ("8", "9"), ("8", "10")])
    distinct = identity.distinct_id_links(raw)
    greatest = identity.keep_greatest_new_id(distinct)
    assert as_pairs(greatest) == [("1", "2"), ("2", "3"), ("3", "4"), ("5", "7"), ("8", "9")]
    advanced = identity.advance_id_links(greatest)
    assert as_pairs(advanced) == [("1", "3"), ("2", "4"), ("3", "4"), ("5", "7"), ("8", "9")]
    again = identity.advance_id_links(identity.keep_greatest_new_id(advanced))
    assert ("1", "4") in as_pairs(again)


def test_links_cycle_and_self_link(spark):
    links = links_df(spark, [("a", "b"), ("b", "a"), ("s", "s")])
    assert as_pairs(identity.advance_id_links(links)) == [("a", "a"), ("b", "b"), ("s", "s")]


def test_links_differing_only_in_dummy_both_survive_and_are_ambiguous(spark):
    links = links_df(spark, [("7", "9")]).unionByName(links_df(spark, [("7", "9")], dummy="1"))
    greatest = identity.keep_greatest_new_id(identity.distinct_id_links(links))
    assert greatest.count() == 2
    sales_rows = staging_rows(spark, [("20200815", "120000", "7", "1")])
    amb = identity.ambiguous_matches(greatest, sales_rows).collect()
    assert [(r["old_id"], r["link_rows"], r["sales_lines"], r["link_refs"]) for r in amb] == [("7", 2, 1, 0)]
    # The remap still yields one row per sale: copies share their new ID.
    assert identity.remap_members(sales_rows, greatest).count() == 1


def test_remap_moves_a_member_one_link_per_run(spark):
    links = identity.advance_id_links(links_df(spark, [("1", "2"), ("2", "3"), ("3", "4")]))
    st = staging_rows(spark, [("20200815", "120000", "1", "10")])
    once = identity.remap_members(st, links)
    assert once.first()["member"] == "3"
    twice = identity.remap_members(once, links)
    assert twice.first()["member"] == "4"


def test_closure_follows_chains_and_cycles(spark):
    pairs = [("1", "2"), ("2", "3"), ("3", "4"), ("a", "b"), ("b", "c"), ("c", "a"), ("t", "a"), ("s", "s")]
    pairs += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    out = {r["old_id"]: (r["final_id"], r["in_cycle"]) for r in identity.id_link_closure(links_df(spark, pairs)).collect()}
    assert out["1"] == ("4", False) and out["3"] == ("4", False)
    assert out["a"] == ("c", True) and out["t"] == ("c", True)
    assert out["s"] == ("s", True)
    assert out["n000"] == ("n040", False)


# Time -------------------------------------------------------------------

AS_OF = dt.date(2020, 8, 15)

TIME_ROWS = [
    ("20200816", "000000", "40"),
    ("20200815", "120000", "-50"),
    ("20200815", "090000", "200"),
    ("20200815", "085959", "100"),
    ("20200805", "000000", "10"),
    ("20200804", "235959", "20"),
    ("20180601", "000000", "4"),
    ("20180531", "235959", "3"),
    ("20180501", "090000", "2"),
    ("20180501", "085959", "1"),
]


@pytest.fixture()
def time_staging(spark):
    return staging_rows(spark, [(d, t, "m", a) for d, t, a in TIME_ROWS])


def test_utc_fact_and_summary(spark, time_staging):
    fact = {r["amount"]: r for r in sales.build_sales(time_staging).collect()}
    assert fact[D("100")]["purchase_timestamp"] == dt.datetime(2020, 8, 14, 23, 59, 59)
    assert fact[D("100")]["purchase_date"] == dt.date(2020, 8, 14)
    assert fact[D("100")]["purchase_time"] == "23:59:59"
    summary = sales.summary_newest_first(sales.summary_from_staging(time_staging, AS_OF)).collect()
    assert [(r[0], r[1], r[2]) for r in summary] == [
        (dt.date(2020, 8, 15), D("250"), 3),
        (dt.date(2020, 8, 5), D("10"), 1),
    ]
    from_fact = sales.daily_summary(sales.build_sales(time_staging), AS_OF).collect()
    assert sorted((r[0], r[1], r[2]) for r in from_fact) == sorted((r[0], r[1], r[2]) for r in summary)


def test_retention_cutoffs(spark, time_staging):
    by_instant = {r["amount"] for r in sales.retain_by_instant(time_staging, AS_OF, 27).collect()}
    assert D("1") not in by_instant and D("2") in by_instant and len(by_instant) == 9
    by_date = {r["amount"] for r in sales.retain_by_date(time_staging, AS_OF, 26).collect()}
    assert by_date == {D(a) for a in ("40", "-50", "200", "100", "10", "20", "4")}


@pytest.mark.parametrize("time_text", ["240000", "83000"])
def test_invalid_time_fails_the_build(spark, time_text):
    st = staging_rows(spark, [("20200815", time_text, "m", "1")])
    with pytest.raises(Exception):
        sales.build_sales(st).collect()


def test_fact_ignores_the_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = sales.build_sales(staging_rows(spark, [("20200308", "113000", "m", "1")])).first()
        assert row["purchase_timestamp"] == dt.datetime(2020, 3, 8, 2, 30)
        assert row["purchase_time"] == "02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


# Masters ----------------------------------------------------------------


def test_admission_dates(spark):
    df = spark.createDataFrame([(20200229,), (20200230,), (0,), (99999999,), (None,), (20231301,)], "admission_date long")
    got = [r[0] for r in masters.parse_admission_date(df).collect()]
    assert got == [dt.date(2020, 2, 29), None, None, None, None, None]


def test_upsert_overwrites_with_nulls_and_keeps_absent_keys(spark):
    target = spark.createDataFrame([("A", "x"), ("B", "y")], "k string, v string")
    source = spark.createDataFrame([("B", None), ("C", "z")], "k string, v string")
    got = sorted(tuple(r) for r in masters.upsert(target, source, ["k"]).collect())
    assert got == [("A", "x"), ("B", None), ("C", "z")]


def test_dedupe_keeps_one_whole_row_nulls_last(spark):
    df = spark.createDataFrame([("A", "p", None), ("A", "q", "1"), ("A", "p", "2")], "k string, a string, b string")
    assert [tuple(r) for r in masters.dedupe(df, ["k"], ["a", "b"]).collect()] == [("A", "p", "2")]


def test_dedupe_plans_a_window_group_limit(spark):
    df = spark.createDataFrame([("A", "p")], "k string, a string")
    plan = masters.dedupe(df, ["k"], ["a"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


# Validation and budgets -------------------------------------------------


def test_member_lines_reasons(spark):
    rows = [
        ("m1", "1", "19x0", None, None, "20200101", "0"),
        ("m2", "1", " 1985 ", None, None, None, "0"),
        ("m3", "1", "１９８５", None, None, None, "0"),
        ("m4", "1", "1985", None, None, "2020-01-01", "0"),
        ("m5", "", "1985", None, None, None, "0"),
        ("m6", "1", "1,985", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, FEEDS["member"].text_schema)
    got = {r["member_code"]: r["reason"] for r in validation.validate_rows(df, FEEDS["member"]).collect()}
    assert got == {
        "m1": "not_integer:birthyear",
        "m2": None,
        "m3": "not_integer:birthyear",
        "m4": "not_integer:admission_date",
        "m5": "missing:sex",
        "m6": "not_integer:birthyear",
    }


def test_error_budget_at_and_over_the_limit(spark):
    feed = FEEDS["jan"]
    good = [("c", "n", None, None, None, None, None, "0")]
    bad = [("c", None, None, None, None, None, None, "0")]
    rows = [(1, *r) for r in good + bad * 10] + [(2, *r) for r in good + bad * 11]
    df = spark.createDataFrame(rows, "upload_id long, " + ", ".join(f"{c} string" for c in feed.columns))
    rep = validation.error_budget_report(
        validation.validate_rows(df, feed).withColumn("feed", F.lit("jan")), "upload_id", {"jan": 10}
    )
    got = {r["upload_id"]: (r["bad_lines"], r["accepted"]) for r in rep.collect()}
    assert got == {1: (10, True), 2: (11, False)}


# Paths ------------------------------------------------------------------


# Run history ------------------------------------------------------------


def test_previous_run_status(spark):
    t = dt.datetime(2020, 8, 15)
    rows = [
        (1, 1, t, "DONE", None),
        (2, 1, t + dt.timedelta(hours=1), "DONE", "boom"),
        (3, 1, t + dt.timedelta(hours=2), "RUNNING", None),
        (4, 1, t + dt.timedelta(hours=3), "DONE", None),
        (5, 2, t + dt.timedelta(hours=5), "DONE", None),
    ]
    df = spark.createDataFrame(
        [(r, p, s, "SCRIPT", "QUERY", st, (e,)) for r, p, s, st, e in rows],
        "run_id long, pipeline long, start_time timestamp, statement_type string, job_type string, state string, "
        "error_result struct<reason: string>",
    )
    got = {r["run_id"]: (r["previous_run_id"], r["needs_rerun"]) for r in runs.previous_run_status(df).collect()}
    assert got == {1: (None, False), 2: (1, False), 3: (2, True), 4: (3, True), 5: (None, False)}
    decisions = {r["pipeline"]: r["action"] for r in runs.rerun_decisions(df).collect()}
    assert decisions == {1: "rerun", 2: "skip"}


def test_multiple_matches_and_budget_operator(spark):
    from posflow.operators.joins import multiple_matches

    target = spark.createDataFrame([("7",), ("8",)], "member string")
    source = links_df(spark, [("7", "9")]).unionByName(links_df(spark, [("7", "9")], dummy="1"))
    assert [tuple(r) for r in multiple_matches(target, source, "member", "old_id").collect()] == [("7", 2)]
    feed = FEEDS["brand"]
    lines = spark.createDataFrame(
        [("f1", "b1", "Tea", "0"), ("f1", "b2", None, "0"), ("f2", "b3", None, "0")], "source_file string, brand_code string, brand_name string, dummy string"
    )
    none_allowed = feed.__class__(**{**feed.__dict__, "max_bad_rows": 0})
    report, good = validation.apply_error_budget(validation.validate_rows(lines, none_allowed), none_allowed)
    assert {r["source_file"]: r["accepted"] for r in report.collect()} == {"f1": False, "f2": False}
    assert good.count() == 0
    one_allowed = feed.__class__(**{**feed.__dict__, "max_bad_rows": 1})
    report, good = validation.apply_error_budget(validation.validate_rows(lines, one_allowed), one_allowed)
    assert {r["source_file"]: r["accepted"] for r in report.collect()} == {"f1": True, "f2": True}
    assert [r["brand_code"] for r in good.collect()] == ["b1"]
