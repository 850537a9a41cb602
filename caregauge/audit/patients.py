"""Patient-level audit aggregates, keyed by medical record number (MRN)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.audit.base import AuditBase
from caregauge.audit.extracts import stress_scores
from caregauge.functions.dates import first_window_date, last_window_date
from caregauge.functions.scores import band_flags
from caregauge.functions.text import as_number
from caregauge.operators.calendar import sum_covering_spans
from caregauge.questionnaire import SCORE

PATIENT_KEY = ["mrn", "period"]
FIRST_SCREEN_COLUMNS = ("first_clinic", "first_specialty", "first_score")

# "First" is the lexicographically lowest visit number, not the earliest timestamp; the other fields break ties.
# min() allows map-side partial aggregation, whereas a ranking window would sort a patient's rows in one task.
FIRST_SCREEN_SQL = """min(struct(
    visit_number, score IS NULL, created_ts, score AS first_score, clinic AS first_clinic, specialty AS first_specialty
))"""


def aggregate_patient_screens(scores: DataFrame) -> DataFrame:
    """Return the number of non-null scores and the first screen for each patient in ``stress_scores``."""
    patient_screens = scores.groupBy(*PATIENT_KEY).agg(
        F.expr("count(score) AS period_count"),
        F.expr(f"{FIRST_SCREEN_SQL} AS first_screen"),
    )
    return patient_screens.select(
        *PATIENT_KEY,
        "period_count",
        *(f"first_screen.{name}" for name in FIRST_SCREEN_COLUMNS),
    )


def period_screen_count(scores: DataFrame) -> DataFrame:
    return aggregate_patient_screens(scores).drop(*FIRST_SCREEN_COLUMNS)


def first_screen(cohort: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each cohort patient's first screen of the period, or nulls if there is none."""
    first_screens = aggregate_patient_screens(scores).drop("period_count")
    return (
        cohort.select(*PATIENT_KEY).distinct().join(first_screens, PATIENT_KEY, "left")
    )


def assign_score_bands(first_screens: DataFrame) -> DataFrame:
    """Add severity band flags for each patient's first score; all flags are null if the score can't be parsed."""
    parsed_scores = first_screens.drop("first_specialty").withColumn(
        "score_number", as_number("first_score")
    )
    return parsed_scores.withColumns(band_flags("score_number"))


def get_score_date_ranges(base: AuditBase) -> DataFrame:
    """Return each score answer with the ``first_date`` and ``last_date`` whose lookback windows contain its visit."""
    return base.answers.filter(f"item = '{SCORE}'").withColumns(
        {
            "first_date": first_window_date("admit_ts"),
            "last_date": last_window_date("admit_ts", base.policy.lookback_days),
            "lookback_count": F.expr("if(value IS NULL, 0, copies)"),
        }
    )


def sum_over_windows(cohort: DataFrame, spans: DataFrame, *measures: str) -> DataFrame:
    """Sum, per patient, the measures of the ``spans`` that cover each cohort row. Patients with none are omitted.

    The sum grows quadratically with a patient's visit count. A bigint overflow, which requires
    billions of visits for one MRN, fails the job with an error that includes the MRN.
    """
    counted_spans = spans.withColumn("spans", F.lit(1))
    daily_totals = sum_covering_spans(
        cohort, counted_spans, "patient_id", "admit_date", ["spans", *measures]
    ).filter("spans > 0")
    overflow_error_sql = "raise_error(printf('the lookback count of record %s is too large for a bigint', mrn))"
    sum_exprs = (
        F.expr(f"coalesce(try_sum({name}), {overflow_error_sql}) AS {name}")
        for name in measures
    )
    return (
        cohort.join(daily_totals, ["patient_id", "admit_date"])
        .groupBy(*PATIENT_KEY)
        .agg(*sum_exprs)
    )


def lookback_screen_count(base: AuditBase) -> DataFrame:
    """Count the scores in the lookback window of each cohort row, and sum the counts per patient.

    A score in two windows counts twice. The total is later joined to all of the patient's visits, so a
    screen in December masks a missed screen in January; ``visit_lookback`` evaluates each visit independently.
    """
    return sum_over_windows(base.cohort, get_score_date_ranges(base), "lookback_count")


def build_patient_history(base: AuditBase) -> DataFrame:
    """Return the period count, first screen and lookback count for each patient with a score answer."""
    patient_screens = aggregate_patient_screens(stress_scores(base.cohort_answers()))
    # A visit falls within its own lookback window, so every screened patient has a lookback count.
    return lookback_screen_count(base).join(patient_screens, PATIENT_KEY, "left")
