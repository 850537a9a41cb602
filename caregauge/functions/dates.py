"""Date arithmetic on timezone-naive timestamps, independent of the session time zone.

The *lookback window* of a date runs from 00:00 of ``lookback_days`` before it through 00:00
of the day after it, both inclusive.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(timestamp_col: Column | str) -> Column:
    return F.trunc(F.to_date(timestamp_col), "month")


def first_window_date(timestamp_col: str) -> Column:
    """Return the first date whose lookback window contains the timestamp.

    This is the timestamp's own date, or the previous date if it falls exactly on midnight.
    """
    return F.expr(f"to_date({timestamp_col} - INTERVAL 1 MICROSECOND)")


def last_window_date(timestamp_col: str, lookback_days: int) -> Column:
    """Return the last date whose lookback window contains the timestamp."""
    return F.date_add(F.to_date(timestamp_col), lookback_days)


def minutes_between(start_col: str, end_col: str) -> Column:
    """Return the fractional minutes elapsed between two timestamp columns."""
    microseconds_sql = (
        f"bigint(cast({end_col} - {start_col} AS decimal(18, 6)) * 1000000)"
    )
    return F.expr(f"{microseconds_sql} / 60000000")
