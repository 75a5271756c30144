"""Sales jobs and reports against their reference SQL, on the sf0.01 tables and
on the snapshot with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from table_checks import duck

from posflow.operators import reports
from posflow.plans import sales as P

CASES = [
    ("sales_fact", P.sales_fact_table),
    ("daily_summary", P.summary_table),
    ("daily_summary", P.summary_newest_first_report),
    ("trailing_days", P.trailing_days_lines),
    ("retain_by_instant", P.retained_by_instant),
    ("retain_by_date", P.retained_by_date),
    ("daily_sales_by_office", P.daily_sales_by_office_report),
    ("top_products_by_office", P.top_products_by_office_report),
    ("receipt_totals", P.receipt_totals_report),
    ("member_activity", P.member_activity_report),
    ("products_bought_together", P.products_bought_together_report),
    ("summary_as_published", P.summary_as_published_report),
    ("delivery_partition_stats", P.delivery_partition_stats_report),
    ("late_delivery_report", P.late_delivery_report),
    ("duplicate_sales_lines", P.duplicate_sales_lines_report),
    ("hourly_sales_profile", P.hourly_sales_profile_report),
    ("sales_by_region_zone", P.sales_by_region_zone_report),
    ("member_sales_by_age_band", P.member_sales_by_age_band_report),
    ("unmatched_dimension_keys", P.unmatched_dimension_keys_report),
    ("dangling_product_references", P.dangling_product_references_report),
    ("wide_sales", P.wide_sales_table),
    ("monthly_sales_by_item_division", P.monthly_sales_by_item_division_report),
    ("monthly_sales_by_soo_division", P.monthly_sales_by_soo_division_report),
    ("sales_by_maker_brand", P.sales_by_maker_brand_report),
    ("trailing_blank_product_codes", P.trailing_blank_product_codes_report),
    ("member_cohort_retention", P.member_cohort_retention_report),
    ("delivery_gap_report", P.delivery_gap_report),
    ("master_code_hygiene", P.master_code_hygiene_report),
]


def test_summary_is_newest_first(spark, sf001):
    dates = [r["purchase_date"] for r in P.summary_newest_first_report(spark, sf001).collect()]
    assert dates == sorted(dates, reverse=True) and len(dates) == len(set(dates))


def test_approx_unique_members_within_tolerance(spark, sf001):
    got = {r[0]: r[1] for r in P.approx_daily_unique_members_report(spark, sf001).collect()}
    exact = dict(
        duck(sf001)
        .execute(
            "SELECT CAST(strptime(purchase_date, '%Y%m%d') AS DATE), count(DISTINCT member) "
            "FROM pos_lines WHERE member <> '0000000000' GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_approx_basket_quantiles_within_rank_tolerance(spark, sf001):
    got = {r[0]: (r[1], r[2]) for r in P.approx_basket_value_quantiles_report(spark, sf001).collect()}
    values = duck(sf001).execute(
        "SELECT office, CAST(sum(amount) AS DOUBLE) v FROM pos_lines "
        "GROUP BY office, purchase_date, posnumber, sheetnumber"
    ).fetchall()
    per_office: dict[str, list[float]] = {}
    for office, v in values:
        per_office.setdefault(office, []).append(v)
    assert set(got) == set(per_office)
    for office, vs in per_office.items():
        vs.sort()
        n = len(vs)
        for q, est in zip((0.5, 0.9), got[office]):
            import math

            exact_rank = math.ceil(q * n)
            rank = sum(1 for v in vs if v <= est)
            assert abs(rank - exact_rank) <= max(1, 0.01 * n)


# The rows below are made up for the tests.
SALE = "purchase_date string, office string, member string, amount decimal(38,9)"


def test_members_who_return_are_counted_by_their_first_month(spark):
    rows = [("20241231", "1", "a", 5), ("20250101", "1", "a", 7), ("20250301", "1", "a", -2), ("20241201", "1", "b", 1)]
    rows += [("20250315", "1", "c", 4), ("20250316", "1", "c", 4), ("20240101", "1", "0000000000", 9)]
    found = reports.member_cohort_retention(spark.createDataFrame([(*r[:3], Decimal(r[3])) for r in rows], SALE))
    december, march = dt.date(2024, 12, 1), dt.date(2025, 3, 1)
    assert {tuple(r) for r in found.collect()} == {
        (december, 0, 2, 2, 6), (december, 1, 2, 1, 7), (december, 3, 2, 1, -2), (march, 0, 1, 1, 8),
    }


def test_missing_feeds_are_told_from_quiet_days(spark):
    files = spark.createDataFrame([("A", "20250228"), ("A", "20250228"), ("P", "20250227"), ("?", "20250228")], "office string, business_date string")
    offices = spark.createDataFrame([("A",), ("A",), (None,)], "office_code string")
    codes = spark.createDataFrame([("P", "office"), ("M", "member")], "code string, kind string")
    sale = lambda *rows: spark.createDataFrame([(day, office, "m", Decimal(1)) for day, office in rows], SALE)
    found = reports.delivery_gap_report(
        files, offices, codes, sale(("20250227", "A"), ("20250227", "A"), ("20250301", "A")), sale(("20250227", "P")), "2025-03-01", 2
    )
    early, late = dt.date(2025, 2, 27), dt.date(2025, 2, 28)
    assert {tuple(r) for r in found.collect()} == {("A", early, "missing_feed", 2), ("A", late, "quiet_day", 0), ("P", late, "missing_feed", 0)}


def test_codes_with_blanks_or_other_case_name_their_master_code(spark):
    column = lambda name, *codes: spark.createDataFrame([(c,) for c in codes], f"{name} string")
    lines = [("20250101", " A1", "x\u3000y", Decimal(2)), ("20250102", " A1", "XY", Decimal(3)), ("20250102", "A1", "\u00a0", Decimal(3))]
    found = reports.master_code_hygiene(
        {
            "offices": column("office_code", "A1", None, " "),
            "new_codes": spark.createDataFrame([("Xy", "member"), ("XY", "member"), ("a1", "member")], "code string, kind string"),
            "member_master": spark.createDataFrame([("É", "a 1")], "member_code string, belong string"),
            "pos_lines": spark.createDataFrame(lines, SALE),
            "hand_lines": spark.createDataFrame([("20250101", None, None, Decimal(2))], SALE),
            "member_feed": spark.createDataFrame([("é", "B")], "member_code string, belong string"),
            "id_links": spark.createDataFrame([("A1", "a1")], "old_id string, new_id string"),
        }
    )
    assert {tuple(r) for r in found.collect()} == {
        ("pos_lines.office", " A1", "A1", 2, 5),
        ("member_master.belong", "a 1", "A1", 1, None),
        ("pos_lines.member", "x\u3000y", "Xy", 1, 2),
        ("pos_lines.member", "x\u3000y", "XY", 1, 2),
        ("id_links.old_id", "A1", "a1", 1, None),
    }
