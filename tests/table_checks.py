"""Comparing Spark results with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from pathlib import Path

import duckdb


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for p in Path(root).glob("*.parquet"):
        con.execute(f"CREATE VIEW \"{p.stem}\" AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.000000001")), "f")
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def multiset(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple((x is None, repr(x)) for x in r))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    a, e = multiset(actual), multiset(expected)
    if a != e:
        sa, se = set(a), set(e)
        only_a = [r for r in a if r not in se][:5]
        only_e = [r for r in e if r not in sa][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(e)} expected; only in result: {only_a}; only expected: {only_e}"
        )
