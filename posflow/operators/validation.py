"""Line validation and per-file error budgets.

A landed line is bad when a required field is missing (NULL or empty) or a
typed field does not parse. The reason names the first failing field in
column order. A file loads when its bad lines stay within the feed's budget;
it then loads only its good lines, and a file over budget loads nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posflow.feeds import INT, NUMERIC, Feed
from posflow.functions.textcols import decimal_value, integer_value, is_blank


def line_reason(feed: Feed) -> Column:
    """NULL for a good line, else ``missing:<col>``, ``not_integer:<col>`` or ``not_numeric:<col>``."""
    checks: list[Column] = []
    for f in feed.fields:
        blank = is_blank(f.name)
        if f.required:
            checks.append(F.when(blank, F.lit(f"missing:{f.name}")))
        if f.kind == INT:
            checks.append(F.when(~blank & integer_value(f.name).isNull(), F.lit(f"not_integer:{f.name}")))
        elif f.kind == NUMERIC:
            checks.append(F.when(~blank & decimal_value(f.name).isNull(), F.lit(f"not_numeric:{f.name}")))
    if not checks:
        return F.lit(None).cast("string")
    return F.coalesce(*checks) if len(checks) > 1 else checks[0]


def validate_rows(lines: DataFrame, feed: Feed) -> DataFrame:
    """Add ``reason`` (NULL when good) to every line of one feed."""
    return lines.withColumn("reason", line_reason(feed))


def typed_values(feed: Feed) -> list[Column]:
    """Columns of a good line converted to the feed's types.

    Integers and decimals are read after trimming ASCII spaces; an empty
    optional typed field becomes NULL; text stays exactly as landed.
    """
    out = []
    for f in feed.fields:
        if f.kind == INT:
            out.append(integer_value(f.name).alias(f.name))
        elif f.kind == NUMERIC:
            out.append(decimal_value(f.name).alias(f.name))
        else:
            out.append(F.col(f.name))
    return out


def good_rows(lines: DataFrame, feed: Feed, keep: tuple[str, ...] = ()) -> DataFrame:
    """The good lines of a feed, typed, with any extra ``keep`` columns after them."""
    return lines.where(line_reason(feed).isNull()).select(*typed_values(feed), *keep)


def error_budget_report(
    validated: DataFrame,
    file_col: str,
    budgets: Mapping[str, int],
    feed_col: str = "feed",
) -> DataFrame:
    """Per file: lines, bad lines, and whether it stays within its feed's budget.

    One small aggregate row per file; the per-line data is never collected.
    """
    budget = F.lit(None).cast("bigint")
    for name, limit in budgets.items():
        budget = F.when(F.col(feed_col) == F.lit(name), F.lit(limit)).otherwise(budget)
    report = validated.groupBy(file_col, feed_col).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reason").isNotNull()).alias("bad_lines")
    )
    return report.withColumn("accepted", F.col("bad_lines") <= budget.cast("bigint"))


def accepted_good_lines(validated: DataFrame, report: DataFrame, file_col: str) -> DataFrame:
    """Good lines of accepted files only; rejected files contribute nothing."""
    ok = report.where(F.col("accepted")).select(file_col)
    return validated.where(F.col("reason").isNull()).join(F.broadcast(ok), file_col, "left_semi")


def apply_error_budget(validated: DataFrame, feed: Feed, file_col: str = "source_file") -> tuple[DataFrame, DataFrame]:
    """Per file of one feed: the budget report, and the good lines of accepted files.

    Files within the feed's budget load their good lines; a file over it
    contributes nothing, so its destination stays as it was.
    """
    tagged = validated.withColumn("feed", F.lit(feed.name))
    report = error_budget_report(tagged, file_col, {feed.name: feed.max_bad_rows})
    return report, accepted_good_lines(tagged, report, file_col).drop("feed")


def feed_budgets(feeds: Mapping[str, Feed]) -> dict[str, int]:
    return {name: f.max_bad_rows for name, f in feeds.items()}
