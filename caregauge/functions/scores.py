"""Flags and severity bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caregauge.functions.text import as_number, as_yes_no
from caregauge.questionnaire import BANDS, SCALE, SCORE, YES_NO_ITEMS


def as_flag(condition: Column | str) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(
        F.expr(condition) if isinstance(condition, str) else condition, 1
    ).otherwise(0)


def parse_numeric_answer() -> Column:
    """Parse the ``value`` of a score or yes/no ``item`` as a number; null for invalid values and other items."""
    item = F.col("item")
    return F.when(item == SCORE, as_number("value")).when(
        item.isin(*YES_NO_ITEMS), as_yes_no("value")
    )


def is_on_scale(score: Column) -> Column:
    return score.between(SCALE.low, SCALE.high)


def band_flags(score_col: str) -> dict[str, Column]:
    """Return an indicator per severity band, keyed by column name; all are null for a null score."""
    return {
        band.column(): F.expr(f"int({score_col} BETWEEN {band.low} AND {band.high})")
        for band in BANDS
    }


def band_name(score_col: str) -> Column:
    """Return the name of the score's severity band, or null if no band matches."""
    cases = " ".join(
        f"WHEN {score_col} BETWEEN {band.low} AND {band.high} THEN '{band.name}'"
        for band in BANDS
    )
    return F.expr(f"CASE {cases} END")
