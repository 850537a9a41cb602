"""Compute each visit's verdicts without generating its report rows.

A visit number's rows are the Cartesian product of its visits and its distinct answers to each item. The row count
is the product of their cardinalities, and a matching row exists if every factor has a value that meets the condition.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.audit.base import AuditBase
from caregauge.audit.cohort import clinic_label
from caregauge.audit.patients import build_patient_history
from caregauge.audit.screening import (
    VISIT_NUMBER_KEY,
    get_distinct_answers,
    join_patient_history,
)
from caregauge.operators.joins import left_join_salting_nulls
from caregauge.questionnaire import ATTESTED, DECLINED, ITEMS, SCORE

# Sentinel ``item`` value that tags distinct visits in the union with ``get_distinct_answers``.
VISIT = "visit"


def choices_of(item: str) -> str:
    """Return SQL counting an item's distinct values per visit number. An unanswered item counts as one null value."""
    return f"greatest(count_if(item = '{item}'), 1)"


# SQL for the screening row count of a visit number; null on bigint overflow.
SCREENING_ROW_COUNT_SQL = reduce(
    lambda acc, factor: f"try_multiply({acc}, {factor})",
    map(choices_of, (VISIT, *ITEMS)),
)


def _aggregate_verdicts_by_visit_number(base: AuditBase) -> DataFrame:
    visits = join_patient_history(base.cohort, build_patient_history(base)).selectExpr(
        *VISIT_NUMBER_KEY,
        f"'{VISIT}' AS item",
        "lookback_count > 0 AS screens",
        "first_clinic = clinic AND first_score IS NOT NULL AS completes",
    )
    is_screened_sql = f"item = '{SCORE}' AND text IS NOT NULL OR item IN ('{ATTESTED}', '{DECLINED}') AND code = 1"
    answers = get_distinct_answers(base.cohort_answers()).selectExpr(
        *VISIT_NUMBER_KEY, "item", is_screened_sql, "false"
    )
    screened_counts = {
        item: f"count_if(item = '{item}' AND screens)"
        for item in (VISIT, SCORE, DECLINED, ATTESTED)
    }
    flags = {
        "scored": f"{screened_counts[SCORE]} > 0",
        "declined": f"{screened_counts[DECLINED]} > 0",
        "attested": f"{screened_counts[ATTESTED]} > 0",
        "screened": "count_if(screens) > 0",
        "completed": "count_if(completes) > 0",
        "missed": " AND ".join(
            f"{count} < {choices_of(item)}" for item, count in screened_counts.items()
        ),
    }
    # Group by a struct so that the join with the cohort shuffles both sides and can split skewed partitions.
    grouped = visits.union(answers).groupBy(F.struct(*VISIT_NUMBER_KEY).alias("number"))
    flag_exprs = (
        F.expr(f"int({condition}) AS {name}") for name, condition in flags.items()
    )
    return grouped.agg(
        F.expr(f"{SCREENING_ROW_COUNT_SQL} AS report_rows"), *flag_exprs
    ).select("number.*", "report_rows", *flags)


def compute_cohort_verdicts(base: AuditBase) -> DataFrame:
    """Add ``current_location``, the ``report_rows`` count, and 0/1 flags to each cohort row for whether any report row
    is ``scored``, ``declined``, ``attested``, ``screened``, ``completed`` or ``missed``. Pass a materialized base.
    """
    joined = left_join_salting_nulls(
        base.cohort,
        _aggregate_verdicts_by_visit_number(base),
        VISIT_NUMBER_KEY,
        spread_by=["visit_id"],
    )
    null_key_defaults = {
        "scored": 0,
        "declined": 0,
        "attested": 0,
        "screened": 0,
        "completed": 0,
        "missed": 1,
    }
    return joined.fillna(null_key_defaults).withColumns(
        {
            "current_location": clinic_label("clinic", "specialty", base.policy),
            "report_rows": F.expr("if(visit_number IS NULL, 1, report_rows)"),
        }
    )
