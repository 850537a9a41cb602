"""The base dataset for all patient history queries, with one cleaned row per eligible visit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregauge.audit.answers import (
    get_required_answer_tables,
    aggregate_visit_answers,
    get_clinic_record_answers,
)
from caregauge.audit.cohort import ELIGIBILITY_TABLES, filter_eligible_visits
from caregauge.functions.scores import parse_numeric_answer, band_name
from caregauge.functions.text import as_number, text_equals
from caregauge.questionnaire import (
    ATTESTED,
    CHECKLISTS,
    DECLINED,
    NUMERIC_ITEMS,
    SCALE,
    SCORE,
)
from caregauge.sources.tables import Site

VISIT_IDS = ["visit_id", "patient_id"]
VISIT_COLUMNS = (
    *VISIT_IDS,
    "location_id",
    "provider_name",
    "care_level_code",
    "admit_ts",
)


def get_patient_visits(site: Site, visits: DataFrame | None = None) -> DataFrame:
    """Return eligible visits with a non-null patient ID and admit time."""
    return filter_eligible_visits(site, visits).filter(
        "patient_id IS NOT NULL AND admit_ts IS NOT NULL"
    )


def is_outcome_candidate() -> Column:
    """Check whether a selected ``value`` could be a score or a yes. Most aren't, and are filtered out at scan time."""
    return as_number("value").isNotNull() | text_equals("value", "Yes")


def outcome_aggregates() -> list[Column]:
    """Build a visit's score, attested and declined aggregates from the ``item`` and ``number`` of its answers."""
    return [
        F.expr(
            f"max(if(item = '{SCORE}' AND number BETWEEN {SCALE.low} AND {SCALE.high}, number, NULL)) AS score"
        ),
        F.expr(f"int(max(if(item = '{ATTESTED}', number, NULL)) <=> 1) AS attested"),
        F.expr(f"int(any(item <=> '{DECLINED}' AND number <=> 1)) AS declined"),
    ]


def _join_visit_outcomes(
    site: Site, outcomes: DataFrame, *extra_columns: Column
) -> DataFrame:
    visits = get_patient_visits(site).select(*VISIT_COLUMNS).distinct()
    return site.join(visits, outcomes, VISIT_IDS, "left").select(
        *VISIT_COLUMNS,
        "score",
        band_name("score").alias("band"),
        F.expr("coalesce(attested, 0) AS attested"),
        F.expr("coalesce(declined, 0) AS declined"),
        *extra_columns,
    )


def visit_summary(site: Site) -> DataFrame:
    """Return eligible visits across all dates, with their highest valid score, band, and attested and declined flags.

    Unlike the audit, this joins on visit and patient IDs, so each visit includes only its own answers.
    """
    site.open(*ELIGIBILITY_TABLES, *get_required_answer_tables(NUMERIC_ITEMS))
    answers = (
        get_clinic_record_answers(site, NUMERIC_ITEMS)
        .filter(is_outcome_candidate())
        .withColumn("number", parse_numeric_answer())
    )
    return _join_visit_outcomes(
        site, answers.groupBy(*VISIT_IDS).agg(*outcome_aggregates())
    )


def build_summary_with_problems(site: Site) -> DataFrame:
    """Build ``visit_summary`` and each visit's ``problems`` bitmask in a single pass.

    ``has_<item>`` is true if the visit has any answer to that checklist.
    """
    items = (*NUMERIC_ITEMS, *CHECKLISTS)
    site.open(*ELIGIBILITY_TABLES, *get_required_answer_tables(items))
    answers = aggregate_visit_answers(
        site, get_patient_visits(site), items, dated=False
    ).withColumn("number", parse_numeric_answer())
    answered_flags = (
        F.expr(f"any(item = '{item}') AS has_{item}") for item in CHECKLISTS
    )
    problem_bitmask = F.bit_or("problems").alias("problems")
    outcomes = answers.groupBy(*VISIT_IDS).agg(
        *outcome_aggregates(), problem_bitmask, *answered_flags
    )
    return _join_visit_outcomes(
        site,
        outcomes,
        F.expr("coalesce(problems, 0) AS problems"),
        *(F.col(f"has_{item}") for item in CHECKLISTS),
    )


def problem_visits(site: Site) -> DataFrame:
    """Return the visit_id, patient_id and ``problems`` bitmask of eligible visits with any problem selected."""
    site.open(*ELIGIBILITY_TABLES, *get_required_answer_tables(CHECKLISTS))
    answers = aggregate_visit_answers(site, get_patient_visits(site), CHECKLISTS)
    return (
        answers.groupBy(*VISIT_IDS)
        .agg(F.bit_or("problems").alias("problems"))
        .filter("problems <> 0")
    )
