"""Range partitioning by admission date, so that an audit can skip most data outside its period.

Sorting by ``admit_ts`` isn't enough: Spark reports a TIMESTAMP_NTZ filter as pushed down but skips no data with it,
and the child tables of visits have no such column. Tables are therefore partitioned into folders named by their
minimum and maximum admission date. The rows themselves are unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregauge.period import Period
from caregauge.sources.storage import materialize

RANGE_COLUMNS = ("admitted_from", "admitted_until")
FEWEST_RANGES, VISITS_PER_RANGE = 16, 1_000_000


def choose_range_count(visit_count: int) -> int:
    return max(FEWEST_RANGES, visit_count // VISITS_PER_RANGE)


def with_ranges(visits: DataFrame, num_ranges: int) -> DataFrame:
    """Add ``RANGE_COLUMNS`` to stored visits, using up to ``num_ranges`` date ranges with similar visit counts.

    The bounds come from exact daily counts, so they are deterministic. Visits with a null ``admit_ts`` get null bounds.
    """
    if num_ranges < 1:
        raise ValueError("there must be at least one range")
    dated_visits = visits.withColumn("_day", F.to_date("admit_ts"))
    preceding_count_sql = "sum(count) OVER (ORDER BY _day) - count"
    total_count_sql = "sum(count) OVER ()"
    days = dated_visits.filter("_day IS NOT NULL").groupBy("_day").count()
    days = days.selectExpr(
        "_day",
        f"floor(({preceding_count_sql}) / {total_count_sql} * {num_ranges}) AS _range",
    )
    bounds = (
        agg_fn("_day").over(Window.partitionBy("_range")).alias(name)
        for agg_fn, name in zip((F.min, F.max), RANGE_COLUMNS)
    )
    return dated_visits.join(
        materialize(days.select("_day", *bounds), "ranges"), "_day", "left"
    ).drop("_day")


def prune_ranges(
    df: DataFrame, periods: Sequence[Period], days_before: int, days_after: int
) -> DataFrame:
    """Prune a stored table's ranges that overlap none of the periods, each extended by the given days.

    A table without range columns is returned unchanged.
    """
    if not set(RANGE_COLUMNS) <= set(df.columns):
        return df
    range_start, range_end = (f"cast({bound} AS date)" for bound in RANGE_COLUMNS)
    overlap_conditions = (
        period.overlaps(range_start, range_end, days_before, days_after)
        for period in periods
    )
    return df.filter(" OR ".join([f"{range_start} IS NULL", *overlap_conditions]))
