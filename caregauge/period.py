"""Date ranges covered by an audit."""

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Period:
    """The interval from 00:00 on ``start`` through 00:00 on the day after ``end``, both inclusive.

    A visit exactly at the upper bound also belongs to the next period. A period is empty if
    either date is None.
    """

    start: date | None
    end: date | None

    @classmethod
    def month_of(cls, day: date) -> "Period":
        start = day.replace(day=1)
        next_month_start = (start + timedelta(days=31)).replace(day=1)
        return cls(start, next_month_start - timedelta(days=1))

    @classmethod
    def week_before(cls, day: date) -> "Period":
        return cls(day - timedelta(days=7), day - timedelta(days=1))

    @property
    def days(self) -> int:
        return (
            0
            if self.start is None or self.end is None
            else (self.end - self.start).days + 1
        )

    def __str__(self) -> str:
        return f"{self.start}_{self.end}"

    def holds(self, column: str, days_before: int = 0, days_after: int = 0) -> str:
        """Return a SQL predicate for whether a timestamp column falls in the period, extended by the given days."""
        if self.start is None or self.end is None:
            return "false"
        lower_bound = f"TIMESTAMP_NTZ '{self.start}' - INTERVAL {days_before} DAY"
        upper_bound = f"TIMESTAMP_NTZ '{self.end}' + INTERVAL {days_after + 1} DAY"
        return f"({column} >= {lower_bound} AND {column} <= {upper_bound})"

    def overlaps(
        self,
        range_start: str,
        range_end: str,
        days_before: int = 0,
        days_after: int = 0,
    ) -> str:
        """Return a SQL predicate for whether an inclusive date range overlaps the period, extended by the given days."""
        if self.start is None or self.end is None:
            return "false"
        lower_bound = f"date_sub(DATE '{self.start}', {days_before})"
        upper_bound = f"date_add(DATE '{self.end}', {days_after + 1})"
        return f"({range_end} >= {lower_bound} AND {range_start} <= {upper_bound})"


def months(start: date, end: date) -> list[Period]:
    """Return the calendar months from the one containing ``start`` through the one containing ``end``."""
    periods, month = [], Period.month_of(start)
    while month.start <= end:
        periods.append(month)
        month = Period.month_of(month.end + timedelta(days=1))
    return periods


# Defaults for query functions called without dates. The CLI always requires explicit dates.
DEFAULT_PERIOD = Period(date(2015, 1, 1), date(2015, 12, 31))
DEFAULT_RUN_DATE = date(2015, 10, 1)
DEFAULT_AS_OF = date(2016, 1, 1)
