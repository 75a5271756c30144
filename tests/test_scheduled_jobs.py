"""Scheduled refreshes, run dates, landing sizes and the newer reports on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import gzip
import os
from collections import Counter
from decimal import Decimal as D
from itertools import combinations

import pytest

from posflow.operators import reports
from posflow.operators.runs import previous_run_status
from posflow.plans import maintenance
from posflow.plans.common import run_date
from posflow.plans.refresh import nightly_refresh, refresh_sales_only
from posflow.plans.schedule import run_history, scheduled_refresh
from posflow.sinks import tables as sinks
from posflow.sinks.tables import backup_tables
from posflow.tables import CATALOG, SALES_STAGING, read_table
from posflow.workspace import fresh_dir

TEN = dt.datetime(2025, 3, 31, 22)


def line(day="20250331", time="120000", member="1", product="J", delivered="20250401", receipt="1", amount=5, quantity=1):
    return (day, time, "0001", member, product, D(amount), D(quantity), D(0), "01", receipt, "0", delivered)


@pytest.fixture
def warehouse(spark):
    root = fresh_dir(spark, "wh-test")
    for name in ("jan_source", "member_source", "old_new_id_source"):
        sinks.ensure_table(spark, root, name, CATALOG[name][0])
    links = spark.createDataFrame([("1", "2", "0"), ("2", "3", "0"), ("3", "4", "0")], CATALOG["old_new_id_source"][0])
    sinks.replace_table(links, root, "old_new_id_source")
    return root


def stage(spark, root, *rows):
    sinks.replace_table(spark.createDataFrame(list(rows), SALES_STAGING), root, "transaction_source")


def test_a_failed_night_is_retried_once(spark, warehouse):
    stage(spark, warehouse, line(), line(time="240000"))  # no such time of day, so the fallback fails as well
    first = scheduled_refresh(spark, warehouse, TEN).first()
    assert (first["state"], first["fact_rows"], first["marker_rows"]) == ("FAILED", 0, 0)
    assert "20250331240000" in first["error_result"]["reason"]
    stage(spark, warehouse, line())
    for minutes in (40, 80):
        scheduled_refresh(spark, warehouse, TEN + dt.timedelta(minutes=minutes), retry=True)
    found = run_history(spark, warehouse).orderBy("run_id").select("run_id", "action", "state", "fact_rows", "marker_rows")
    assert [tuple(r) for r in found.collect()][1:] == [(2, "refresh", "DONE", 1, 2), (3, "skip", "DONE", 1, 2)]


def test_the_cause_of_a_degraded_refresh_is_reported(spark, warehouse):
    stage(spark, warehouse, line())
    nightly_refresh(spark, warehouse, "2025-04-01", TEN)
    found = refresh_sales_only(spark, warehouse, "2025-04-01", TEN, cause="masters are late").collect()
    assert {(r["status"], r["cause"]) for r in found} == {("degraded", "masters are late")}


def test_a_delivery_from_the_future_deletes_nothing(spark, warehouse):
    today = f"{dt.date.today():%Y%m%d}"
    stage(spark, warehouse, line(day=today, delivered=today), line(day=today, delivered="20990101"))
    assert maintenance.purge_staging_by_instant(spark, warehouse).count() == 2
    assert run_date(read_table(spark, warehouse, "transaction_source")) == dt.date.today()


def test_entries_of_one_run_count_once(spark):
    early, late = TEN, TEN + dt.timedelta(hours=1)
    rows = [(1, "p", early, None), (2, "p", early, "error"), (2, "p", late, None), (3, "q", late, "error"), (3, "p", late, None)]
    runs = spark.createDataFrame(
        [(run, pipeline, start, "SCRIPT", "QUERY", "DONE", (reason,)) for run, pipeline, start, reason in rows],
        "run_id long, pipeline string, start_time timestamp, statement_type string, job_type string, state string, "
        "error_result struct<reason: string>",
    )
    assert sorted(map(tuple, previous_run_status(runs).collect())) == [(1, "p", None, False), (2, "p", 1, False), (3, "q", None, False)]


def land(root: str, path: str, content: bytes, days_ago: int = 0) -> None:
    file = f"{root}/{path}"
    os.makedirs(os.path.dirname(file), exist_ok=True)
    with open(file, "wb") as out:
        out.write(content)
    time = dt.datetime(2025, 4, 1).timestamp() - 86400 * days_ago
    os.utime(file, (time, time))


def test_pairs_of_large_receipts(spark):
    receipts = {"1": "ABCDEFGHIJK", "2": "AB", "3": "A", "4": "BCA"}
    rows = [line(product=x, receipt=k) for k, products in receipts.items() for x in products + products[:1]]
    rows.append(line(product="Z", receipt="2", quantity=-1))
    pairs = Counter(pair for products in receipts.values() for pair in combinations(sorted(products), 2))
    each = Counter("".join(receipts.values()))
    found = reports.products_bought_together(spark.createDataFrame(rows, SALES_STAGING), large=3)
    assert {tuple(r) for r in found.collect()} == {(a, b, n, each[a], each[b]) for (a, b), n in pairs.items()}


def test_late_sales_move_published_totals(spark):
    rows = [line("20250301", delivered="20250302"), line("20250301", delivered="20250305", amount=7)]
    rows += [line("20250301", delivered="20250313"), line("20250306", delivered="20250304", amount=1)]  # too late, too early
    found = reports.summary_as_published(spark.createDataFrame(rows, SALES_STAGING)).collect()
    march = lambda day: dt.date(2025, 3, day)
    expected = {(march(k), march(1), D(5 if k < 5 else 12), 1 if k < 5 else 2) for k in range(2, 12)}
    assert {tuple(r) for r in found} == expected | {(march(k), march(6), D(1), 1) for k in range(6, 14)}
