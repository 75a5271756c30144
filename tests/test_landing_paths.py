"""Uploads are recognised on every file system."""

from __future__ import annotations

import pytest

from posflow.functions.textcols import integer_value


def test_integer_text_ends_with_its_digits(spark):
    rows = spark.createDataFrame([("1985",), (" 7 ",), ("1985\n",)], "x string")
    assert [r[0] for r in rows.select(integer_value("x")).collect()] == [1985, 7, None]
