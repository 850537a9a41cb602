"""Range joins and interval merges on data aggregated to one row per key and day.

Self-joining a patient's visits is quadratic. Instead, rows are first aggregated by day on the
map side, so a key's window partition is bounded by the number of calendar days regardless of
how many rows the key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def daily_window(key: str, date_col: str = "admit_date") -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by date, with range frames measured in days."""
    return Window.partitionBy(key).orderBy(F.unix_date(date_col))


def sum_covering_spans(
    days: DataFrame, spans: DataFrame, key: str, date_col: str, measures: Sequence[str]
) -> DataFrame:
    """For each distinct ``key`` and ``date_col`` in ``days``, sum the measures of the key's spans covering that date.

    A span covers ``first_date`` through ``last_date`` inclusive. Its measures are added on the first date
    and subtracted the day after the last, so a running sum gives the totals.
    """
    start_fields = ", ".join(["first_date", *measures])
    end_fields = ", ".join(
        [
            "date_add(last_date, 1) AS first_date",
            *(f"-{name} AS {name}" for name in measures),
        ]
    )
    deltas = spans.filter("first_date <= last_date").selectExpr(
        key,
        f"inline(array(struct({start_fields}), struct({end_fields}))) AS ({', '.join([date_col, *measures])})",
    )
    query_days = days.selectExpr(
        key, date_col, *(f"0L AS {name}" for name in measures), "true AS asked"
    )
    daily = (
        deltas.unionByName(query_days, allowMissingColumns=True)
        .filter(f"{key} IS NOT NULL")
        .groupBy(key, date_col)
        .agg(
            F.expr("max(asked) AS asked"),
            *(F.expr(f"sum({name}) AS {name}") for name in measures),
        )
    )
    window = daily_window(key, date_col)
    return (
        daily.withColumns({name: F.sum(name).over(window) for name in measures})
        .filter("asked")
        .drop("asked")
    )


def merge_spans(
    spans: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    max_gap: str,
    *aggs: Column,
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap`` (a SQL interval) apart.

    Returns ``key``, ``start_col``, ``end_col`` and the aggregates ``aggs`` for each merged span.
    ``spans`` should hold no more than a few rows per key and day.
    """
    window = Window.partitionBy(key).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_opens", F.col(start_col) > prev_max_end + F.expr(max_gap))
        .withColumn("_span", F.count_if("_opens").over(window))
        .groupBy(key, "_span")
        .agg(F.min(start_col).alias(start_col), F.max(end_col).alias(end_col), *aggs)
        .drop("_span")
    )
