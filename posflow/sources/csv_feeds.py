"""Headerless gzip CSV feed files.

Files are UTF-8, quoted with ``'`` (a quote inside a value is doubled),
may hold newlines inside quoted values, and bind fields by position. Every
field is read as text, exactly as landed: an unquoted empty field is NULL,
a quoted empty field ``''`` stays an empty string, blanks and backslashes are
kept. Lines with too few fields get NULLs for the missing trailing ones and
surplus fields are dropped; neither is an error here (validation decides
whether the line is good).

Gzip is not splittable, so each file is one task; many files are read in one
scan and later stages repartition as they need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posflow.feeds import Feed

# A field equal to this text is read as NULL. It never occurs in feed files,
# so only truly empty unquoted fields become NULL and '' stays ''.
NULL_MARKER = "\u0000posflow-null\u0000"

FILE_COLUMN = "source_file"


def _reader(spark: SparkSession, feed: Feed):
    return (
        spark.read.schema(feed.text_schema)
        .option("header", False)
        .option("encoding", "UTF-8")
        .option("quote", "'")
        .option("escape", "'")
        .option("multiLine", True)
        .option("nullValue", NULL_MARKER)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def read_feed(spark: SparkSession, paths: Sequence[str], feed: Feed) -> DataFrame:
    """Read feed files as text in the feed's column order, plus the ``source_file`` URI."""
    df = _reader(spark, feed).csv(list(paths))
    return df.select(*feed.columns, F.col("_metadata.file_path").alias(FILE_COLUMN))


def read_feed_ragged(spark: SparkSession, paths: Sequence[str], feed: Feed) -> DataFrame:
    """Read files whose lines may have too few or too many fields.

    The same scan as ``read_feed``: missing trailing fields are NULL and
    surplus fields are dropped; it is spelled out separately because feeds
    without required fields (``item``) rely on it to accept short lines.
    """
    return read_feed(spark, paths, feed)
