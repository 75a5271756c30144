"""Sinks, landed-file loads and the stream, on made-up files and rows.

Every file and row here is invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from posflow.feeds import FEEDS
from posflow.operators.sales import build_sales, retain_by_date, retain_by_instant
from posflow.plans import loads, maintenance, refresh
from posflow.sinks import tables as sinks
from posflow.sources.csv_feeds import read_feed
from posflow.tables import SALES_STAGING, read_table, table_path
from posflow.workspace import fresh_dir, names_in

D = decimal.Decimal


def land(root: str, upload_id: int, path: str, lines: list[str], mtime: dt.datetime) -> None:
    full = os.path.join(root, str(upload_id), path)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with gzip.open(full, "wt", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    stamp = mtime.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(full, (stamp, stamp))


def manifest(spark, rows):
    return spark.createDataFrame(
        [(u, p, 1000, t) for u, p, t in rows], "upload_id bigint, path string, length bigint, modification_time timestamp"
    )


def test_csv_fidelity(spark):
    root = tempfile.mkdtemp(prefix="posflow-csv-")
    lines = ["001,'Tea, green',0", "002,'Kid''s',0", "003,'two\nlines',0", "004,'ends\\',0", "005,緑茶,0,extra", "006,Short", "007,,0", "008,'',0"]
    land(root, 1, "data/brand.csv.gz", lines, dt.datetime(2020, 8, 15))
    rows = {r["brand_code"]: r for r in read_feed(spark, [f"{root}/1/data/brand.csv.gz"], FEEDS["brand"]).collect()}
    assert rows["001"]["brand_name"] == "Tea, green"
    assert rows["002"]["brand_name"] == "Kid's"
    assert rows["003"]["brand_name"] == "two\nlines"
    assert rows["004"]["brand_name"] == "ends\\"
    assert rows["005"]["brand_name"] == "緑茶" and rows["005"]["dummy"] == "0"
    assert rows["006"]["dummy"] is None
    assert rows["007"]["brand_name"] is None
    assert rows["008"]["brand_name"] == ""


def test_load_budget_winner_and_unchanged_destination_on_reject(spark):
    landing = tempfile.mkdtemp(prefix="posflow-landing-")
    warehouse = fresh_dir(spark, "wh-test")
    t = dt.datetime(2020, 8, 15)
    good = [f"J{i},'name {i}',,,,,,0" for i in range(5)]
    land(landing, 1, "data/jan.csv.gz", good + ["JX,,,,,,,0"] * 10, t)
    land(landing, 2, "data/diff_jan_20200816.csv.gz", good + ["JX,,,,,,,0"] * 11, t + dt.timedelta(days=1))
    land(landing, 3, "data/diff_jan_20200801.csv.gz", good[:1], t - dt.timedelta(days=10))
    rep = loads.load_uploads(
        spark,
        manifest(spark, [(1, "data/jan.csv.gz", t), (2, "data/diff_jan_20200816.csv.gz", t + dt.timedelta(days=1)),
                         (3, "data/diff_jan_20200801.csv.gz", t - dt.timedelta(days=10))]),
        landing,
        warehouse,
    )
    got = {r["upload_id"]: (r["status"], r["reason"], r["lines"], r["bad_lines"]) for r in rep.collect()}
    assert got[1] == ("applied", None, 15, 10)
    assert got[2] == ("rejected", "over_budget", 16, 11)
    assert got[3] == ("superseded", None, 1, 0)
    assert read_table(spark, warehouse, "jan_source").count() == 5


def sales_line(day: str, amount: str) -> str:
    return f"'{day}','120000','0001','M1','4900000000001',{amount},1,0,'01','1','0'"


def test_sales_deliveries_replace_only_their_partition(spark):
    landing = tempfile.mkdtemp(prefix="posflow-landing-")
    warehouse = fresh_dir(spark, "wh-test")
    t = dt.datetime(2020, 8, 15)
    land(landing, 1, "data/diff_transaction_20200815.csv.gz", [sales_line("20200814", "10")] * 3, t)
    land(landing, 2, "data/diff_transaction_20200816.csv.gz", [sales_line("20200815", "20")], t)
    m = [(1, "data/diff_transaction_20200815.csv.gz", t), (2, "data/diff_transaction_20200816.csv.gz", t)]
    loads.load_uploads(spark, manifest(spark, m), landing, warehouse)
    # Redeliver 20200815 as an empty file, and 20200816 with a bad line: one bad line rejects the file.
    land(landing, 3, "data/diff_transaction_20200815.csv.gz", [], t + dt.timedelta(days=1))
    land(landing, 4, "data/diff_transaction_20200816.csv.gz", [sales_line("20200815", "x")], t + dt.timedelta(days=1))
    m2 = [(3, "data/diff_transaction_20200815.csv.gz", t + dt.timedelta(days=1)),
          (4, "data/diff_transaction_20200816.csv.gz", t + dt.timedelta(days=1))]
    previous = read_table(spark, warehouse, loads.REPORT_TABLE, schema=loads.REPORT_SCHEMA)
    rep = loads.load_uploads(spark, manifest(spark, m2), landing, warehouse, previous=previous)
    status = {r["upload_id"]: r["status"] for r in rep.collect()}
    assert status == {1: "superseded", 2: "applied", 3: "applied", 4: "rejected"}
    days = {r["delivery_date"]: r["n"] for r in read_table(spark, warehouse, "transaction_source").groupBy("delivery_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert days == {"20200816": 1}


def test_empty_sales_files_write_no_partition_each(spark):
    landing = tempfile.mkdtemp(prefix="posflow-landing-")
    warehouse = fresh_dir(spark, "wh-test")
    t = dt.datetime(2020, 8, 15)
    uploads = [(k, f"data/diff_transaction_202008{k:02}.csv.gz", t) for k in range(1, 7)]
    for upload_id, path, _ in uploads:
        land(landing, upload_id, path, [], t)
    rep = loads.load_uploads(spark, manifest(spark, uploads), landing, warehouse)
    assert [r["status"] for r in rep.collect()] == ["applied"] * 6
    assert read_table(spark, warehouse, "transaction_source").count() == 0
    assert len([x for x in names_in(spark, table_path(warehouse, "transaction_source")) if x.startswith("delivery_date=")]) == 1


def test_replace_delivery_and_marker_and_backup(spark):
    warehouse = fresh_dir(spark, "wh-test")
    rows = [("20200815", "120000", "0001", "M1", "J", D(1), D(1), D(0), "01", "1", "0", day) for day in ("20200815", "20200816")]
    st = spark.createDataFrame(rows, SALES_STAGING)
    sinks.replace_table(st, warehouse, "transaction_source")
    redelivered = st.where(F.col("delivery_date") == "20200815")
    sinks.replace_delivery(redelivered, warehouse, "transaction_source", "20200816", reads_target=True)
    sinks.replace_delivery(redelivered, warehouse, "transaction_source", "20200816", reads_target=True)
    got = sorted(r["delivery_date"] for r in read_table(spark, warehouse, "transaction_source").collect())
    assert got == ["20200815", "20200816"]
    sinks.replace_delivery(spark.createDataFrame([], SALES_STAGING), warehouse, "transaction_source", "20200816")
    assert read_table(spark, warehouse, "transaction_source").count() == 1

    now = dt.datetime(2020, 8, 14, 22, 0)
    assert sinks.append_refresh_marker(spark, warehouse, now).count() == 2
    log = sinks.append_refresh_marker(spark, warehouse, now)
    assert log.count() == 3 and log.first()["update_timestamp"] == dt.datetime(2020, 8, 15, 7, 0)

    backup = fresh_dir(spark, "backup-test")
    old = spark.createDataFrame([("old",)], "note string")
    old.write.parquet(f"{backup}/gone.parquet")
    rep = {r["table_name"]: (r["status"], r["rows"]) for r in sinks.backup_tables(spark, warehouse, backup, ["transaction_source", "gone"]).collect()}
    assert rep == {"transaction_source": ("copied", 1), "gone": ("skipped", None)}
    assert spark.read.parquet(f"{backup}/gone.parquet").count() == 1


def test_rewrite_from_itself_is_safe_and_idempotent(spark):
    warehouse = fresh_dir(spark, "wh-test")
    rows = [("A", "p", None, None, None, None, None, "0"), ("A", "q", None, None, None, None, None, "0")]
    sinks.replace_table(spark.createDataFrame(rows, FEEDS["jan"].typed_schema), warehouse, "jan_source")
    once = sorted(tuple(r) for r in refresh.dedupe_staging_in_place(spark, warehouse).collect())
    twice = sorted(tuple(r) for r in refresh.dedupe_staging_in_place(spark, warehouse).collect())
    assert once == twice == [("A", "p", None, None, None, None, None, "0")]


def test_a_failed_write_keeps_the_table(spark):
    warehouse = fresh_dir(spark, "wh-test")
    rows = [("20200815", "120000", "0001", "1", "J", D(5), D(1), D(0), "01", "1", "0", "20200815")]
    staging = sinks.replace_table(spark.createDataFrame(rows, SALES_STAGING), warehouse, "transaction_source")
    refresh.rebuild_fact(spark, warehouse)
    broken = F.when(F.col("member") == "1", F.raise_error(F.lit("broken"))).otherwise(F.col("member"))
    with pytest.raises(Exception, match="broken"):
        sinks.replace_table(staging.withColumn("member", broken.cast("string")), warehouse, "transaction_source")
    assert read_table(spark, warehouse, "transaction_source").count() == 1
    midnight = spark.createDataFrame([(*rows[0][:1], "240000", *rows[0][2:])], SALES_STAGING)
    for cluster in (True, False):
        with pytest.raises(Exception):
            sinks.write_by_day(build_sales(midnight), warehouse, "transaction", cluster=cluster)
        assert read_table(spark, warehouse, "transaction").count() == 1


def test_an_interrupted_replacement_is_restored(spark):
    warehouse = fresh_dir(spark, "wh-test")
    version = lambda text: spark.createDataFrame([(text, "M", "0")], "brand_code string, brand_name string, dummy string")
    sinks.replace_table(version("old"), warehouse, "brand")
    sinks.replace_table(version("new"), warehouse, "brand")
    live, previous = f"{warehouse}/brand.parquet", f"{warehouse}/_previous/brand.parquet"
    assert spark.read.parquet(previous).first()["brand_code"] == "old"
    os.rename(live, f"{previous}.aside")
    sinks.restore_interrupted(spark, warehouse)
    assert read_table(spark, warehouse, "brand").first()["brand_code"] == "new"
    os.rename(previous, f"{previous}.aside")
    sinks.restore_interrupted(spark, warehouse)
    assert spark.read.parquet(previous).first()["brand_code"] == "old"


def test_retention_fails_on_dates_it_cannot_read(spark):
    for day in (" 20200401", "2019-04-01", "20190230"):
        row = (day, "120000", "0001", "1", "J", D(5), D(1), D(0), "01", "1", "0", "20200815")
        lines = spark.createDataFrame([row], SALES_STAGING)
        for kept in (retain_by_instant(lines, "2025-04-01"), retain_by_date(lines, "2025-04-01")):
            with pytest.raises(Exception):
                kept.collect()


def test_nightly_failure_falls_back_to_sales_only(spark, monkeypatch):
    warehouse = fresh_dir(spark, "wh-test")
    staging = spark.createDataFrame(
        [("20200815", "120000", "0001", "1", "J", D(5), D(1), D(0), "01", "1", "0", "20200815")], SALES_STAGING
    )
    sinks.replace_table(staging, warehouse, "transaction_source")
    links = spark.createDataFrame([("1", "2", "0"), ("2", "3", "0")], "old_id string, new_id string, dummy string")
    sinks.replace_table(links, warehouse, "old_new_id")

    def fail(*_):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(refresh, "merge_product_master", fail)
    rep = refresh.nightly_refresh(spark, warehouse, as_of="2020-08-15").collect()
    assert {r["status"] for r in rep} == {"degraded"}
    assert [r["table_name"] for r in rep] == ["old_new_id", "transaction_source", "transaction", "transaction_summary", "update"]
    assert read_table(spark, warehouse, "transaction_source").first()["member"] == "3"
    assert not sinks.table_exists(spark, warehouse, "jan")


def test_rewriting_a_partitioned_table_moves_no_rows_between_tasks(spark, monkeypatch):
    warehouse, backup = fresh_dir(spark, "kept"), fresh_dir(spark, "kept-backup")
    line = ("20250401", "120000", "s1", "old", "p1", decimal.Decimal(1), decimal.Decimal(1), decimal.Decimal(1), "1", "1", "d")
    names = ["purchase_date", "purchase_time", "office", "member", "jan_code", "amount", "quantity", "profit", "posnumber", "sheetnumber", "dummy"]
    row = dict(zip(names, line, strict=True))
    lines = [{**row, "delivery_date": "20250401"}, {**row, "purchase_date": "20200101", "delivery_date": "20250402"}]
    staged = spark.createDataFrame([tuple(x[c] for c in SALES_STAGING.fieldNames()) for x in lines], SALES_STAGING)
    sinks.replace_table(staged, warehouse, "transaction_source")
    sinks.replace_table(build_sales(staged), warehouse, "transaction")
    sinks.replace_table(spark.createDataFrame([("old", "new", "d")], "old_id string, new_id string, dummy string"), warehouse, "old_new_id")
    monkeypatch.setattr(sinks, "clustered", lambda df, column: pytest.fail("shuffled by " + column))
    assert refresh.remap_staging(spark, warehouse).changed == 2
    assert maintenance.daily_backup(spark, warehouse, backup, ["transaction"]).first()["rows"] == 2
    assert maintenance.purge_fact_by_date(spark, warehouse, "2025-04-02").count() == 1
    for purge in (maintenance.purge_staging_by_instant, maintenance.purge_staging_by_date):
        assert [(r["member"], r["delivery_date"]) for r in purge(spark, warehouse, "2025-04-02").collect()] == [("new", "20250401")]


def test_a_large_table_already_grouped_by_partition_is_not_shuffled(spark):
    tasks = spark.sparkContext.defaultParallelism
    grouped = spark.range(0, 4 * tasks, 1, tasks).withColumn("day", F.floor(F.col("id") / 4))
    mixed = grouped.withColumn("day", F.col("id") % 4)
    assert sinks.clustered(grouped, "day") is grouped
    assert sinks.clustered(mixed, "day") is not mixed


def test_the_fact_keeps_late_lines_and_shuffles_no_others(spark, monkeypatch):
    warehouse = fresh_dir(spark, "fact")
    line = ("0001", "1", "J", D(5), D(1), D(0), "01", "1", "0", "20250402")
    days = [("20250401", "120000"), ("20250401", "083000"), ("20250301", "120000"), ("20250402", "120000")]
    staged = spark.createDataFrame([(*day, *line) for day in days], SALES_STAGING)
    sinks.replace_table(staged, warehouse, "transaction_source")
    monkeypatch.setattr(sinks, "clustered", lambda df, column: pytest.fail("shuffled by " + column))
    assert refresh.rebuild_fact(spark, warehouse).rows == 4
    written = read_table(spark, warehouse, "transaction")
    assert sorted(written.collect()) == sorted(build_sales(staged).select(written.columns).collect())


def test_landed_lines_are_typed_as_they_are_read(spark):
    landing = tempfile.mkdtemp(prefix="posflow-landing-")
    path = "data/diff_transaction_20200815.csv.gz"
    land(landing, 1, path, [sales_line("20200814", "' 10 '"), sales_line("20200814", "x")], dt.datetime(2020, 8, 15))
    staged = spark.read.parquet(loads._scan_feed(spark, landing, FEEDS["transaction"], [(1, path)]))
    assert {(r["amount"], r["reason"]) for r in staged.collect()} == {(D(10), None), (None, "not_numeric:amount")}
