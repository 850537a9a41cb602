"""Screening coverage at each visit. Every function takes the output of ``visit_summary``.

Window functions run over one row per patient and day, and their results are joined back on that
key to avoid skew from patients with very many visits. Functions that join back read the summary
twice, so materialize it first.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregauge.functions.dates import first_window_date
from caregauge.operators.calendar import daily_window, merge_spans

PATIENT_DAY_KEY = ["patient_id", "admit_date"]
COVERED_SQL = "int(window_scores > 0 OR attested = 1 OR declined = 1) AS covered"
COMPARED_LOOKBACKS = (0, 14, 30, 45, 60, 90)


def with_admit_date(summary: DataFrame) -> DataFrame:
    return summary.withColumn("admit_date", F.to_date("admit_ts"))


def _with_midnight_overlap(summary: DataFrame) -> DataFrame:
    """Flag visits at exactly midnight, which also fall in the previous day's lookback window."""
    return with_admit_date(summary).withColumn(
        "at_midnight", first_window_date("admit_ts") < F.col("admit_date")
    )


def with_window_totals(summary: DataFrame, key: str, lookback_days: int) -> DataFrame:
    """Add window_visits, window_scores and highest_score, aggregated by ``key`` over each visit's lookback window."""
    daily = (
        _with_midnight_overlap(summary)
        .groupBy(key, "admit_date")
        .agg(
            F.expr("count(*) AS visits"),
            F.expr("count(score) AS scores"),
            F.expr("max(score) AS highest"),
            F.expr("count_if(at_midnight) AS midnight_visits"),
            F.expr("count(if(at_midnight, score, NULL)) AS midnight_scores"),
            F.expr("max(if(at_midnight, score, NULL)) AS midnight_highest"),
        )
    )
    lookback = daily_window(key).rangeBetween(-lookback_days, 0)
    next_day = daily_window(key).rangeBetween(1, 1)
    totals = daily.select(
        key,
        "admit_date",
        (
            F.sum("visits").over(lookback)
            + F.zeroifnull(F.sum("midnight_visits").over(next_day))
        ).alias("window_visits"),
        (
            F.sum("scores").over(lookback)
            + F.zeroifnull(F.sum("midnight_scores").over(next_day))
        ).alias("window_scores"),
        F.greatest(
            F.max("highest").over(lookback), F.max("midnight_highest").over(next_day)
        ).alias("highest_score"),
    )
    return with_admit_date(summary).join(totals, [key, "admit_date"])


def visit_lookback(summary: DataFrame, lookback_days: int) -> DataFrame:
    """Flag each visit as covered if its lookback window contains a score, or if it is attested or declined."""
    return with_window_totals(summary, "patient_id", lookback_days).selectExpr(
        "visit_id",
        "patient_id",
        "location_id",
        "admit_ts",
        "window_visits",
        "window_scores",
        "highest_score",
        COVERED_SQL,
    )


def attestation_check(summary: DataFrame, lookback_days: int) -> DataFrame:
    """Count attested visits with no earlier score in the lookback window, per clinic and provider."""
    visits = with_admit_date(summary)
    daily = visits.groupBy(*PATIENT_DAY_KEY).agg(
        F.expr("min(if(score IS NULL, NULL, admit_ts)) AS scored_ts"),
        F.expr("any(attested = 1) AS has_claims"),
    )
    earliest_score_ts = F.min("scored_ts").over(
        daily_window("patient_id").rangeBetween(-lookback_days, 0)
    )
    attested_days = daily.withColumn("scored_ts", earliest_score_ts).filter(
        "has_claims"
    )
    attestations = visits.filter("attested = 1").join(attested_days, PATIENT_DAY_KEY)
    return (
        attestations.withColumn(
            "unsupported_patient", F.expr("if(scored_ts < admit_ts, NULL, patient_id)")
        )
        .groupBy("location_id", "provider_name")
        .agg(
            F.expr("count(*) AS attested_visits"),
            F.expr("count(unsupported_patient) AS unsupported_visits"),
            F.expr("count(DISTINCT unsupported_patient) AS unsupported_patients"),
            F.expr("count(unsupported_patient) / count(*) AS unsupported_rate"),
        )
    )


def lookback_sensitivity(summary: DataFrame, lookbacks: Sequence[int]) -> DataFrame:
    """Compute the fraction of each clinic's visits covered by a score for each lookback length.

    The age of the most recent score is computed once and reused for all lengths.
    """
    daily = (
        _with_midnight_overlap(summary)
        .groupBy(*PATIENT_DAY_KEY, "location_id")
        .agg(
            F.expr("count(*) AS visits"),
            F.expr("max(if(score IS NULL, NULL, admit_date)) AS scored_date"),
            F.expr("any(at_midnight AND score IS NOT NULL) AS scored_at_midnight"),
        )
    )
    patient_window = daily_window("patient_id")
    score_age = F.when(
        F.max("scored_at_midnight").over(patient_window.rangeBetween(1, 1)), 0
    ).otherwise(F.datediff("admit_date", F.max("scored_date").over(patient_window)))
    covered_counts_sql = ", ".join(
        f"struct({days}, sum(if(age <= {days}, visits, 0)))" for days in lookbacks
    )
    return (
        daily.withColumn("age", score_age)
        .groupBy("location_id")
        .agg(
            F.expr("sum(visits) AS visit_count"),
            F.expr(f"array({covered_counts_sql}) AS covered"),
        )
        .selectExpr(
            "location_id",
            "visit_count",
            "inline(covered) AS (lookback_days, covered_visits)",
        )
        .selectExpr(
            "location_id",
            "lookback_days",
            "visit_count",
            "covered_visits",
            "covered_visits / visit_count AS covered_rate",
        )
    )


def patients_due(summary: DataFrame, as_of: date, lookback_days: int) -> DataFrame:
    """Return patients seen before ``as_of`` who have no score, or whose last score is older than ``lookback_days``."""
    prior_visits = with_admit_date(
        summary.filter(f"admit_ts < TIMESTAMP_NTZ '{as_of}'")
    )
    daily = prior_visits.groupBy(*PATIENT_DAY_KEY).agg(
        F.expr("count(*) AS visits"),
        F.expr("max(if(score IS NULL, NULL, admit_date)) AS scored_date"),
        F.expr("max(struct(admit_ts, visit_id, location_id)) AS latest"),
    )
    days_overdue_sql = f"datediff(DATE '{as_of}', last_score_date) - {lookback_days}"
    return (
        daily.withColumn(
            "last_score_date",
            F.max("scored_date").over(Window.partitionBy("patient_id")),
        )
        .filter(f"last_score_date IS NULL OR {days_overdue_sql} > 0")
        .groupBy("patient_id", "last_score_date")
        .agg(
            F.expr(f"{days_overdue_sql} AS days_overdue"),
            F.expr("max(latest).admit_ts AS last_admit_ts"),
            F.expr("max(latest).location_id AS last_location_id"),
            F.expr("sum(if(admit_date <= last_score_date, 0, visits)) AS visits_since"),
        )
    )


def coverage_intervals(summary: DataFrame, lookback_days: int) -> DataFrame:
    """Return each patient's contiguous intervals of screening coverage, with the gap in days before each."""
    daily = (
        with_admit_date(summary.filter("score IS NOT NULL"))
        .groupBy(*PATIENT_DAY_KEY)
        .count()
    )
    spans = daily.selectExpr(
        "*",
        "admit_date AS covered_from",
        f"date_add(admit_date, {lookback_days}) AS covered_to",
    )
    screen_count = F.expr("sum(count) AS screens")
    intervals = merge_spans(
        spans,
        "patient_id",
        "covered_from",
        "covered_to",
        "INTERVAL 1 DAY",
        screen_count,
    )
    previous_end = F.lag("covered_to").over(daily_window("patient_id", "covered_from"))
    return intervals.withColumn(
        "gap_days", F.datediff("covered_from", previous_end) - 1
    )


def required_screen_schedule(summary: DataFrame, lookback_days: int) -> DataFrame:
    """Find each patient's minimal set of visits requiring a screen, with visit and score counts until the next one.

    Each due date depends on the previous one, so dates are selected greedily by folding over a
    sorted array. The array is bounded at one element per calendar day.
    """
    daily = (
        with_admit_date(summary)
        .groupBy(*PATIENT_DAY_KEY)
        .agg(
            F.expr(
                "min(struct(admit_ts, visit_id, int(score IS NOT NULL) AS scored)) AS opening"
            ),
            F.expr("count(*) AS visits"),
            F.expr("count(score) AS scores"),
        )
    )
    patients = daily.groupBy("patient_id").agg(
        F.expr("collect_list((admit_date, opening, visits, scores)) AS days")
    )
    due_dates_sql = f"""aggregate(
        sort_array(days.admit_date),
        cast(array() AS array<date>),
        (due, day) -> if(datediff(day, try_element_at(due, -1)) <= {lookback_days}, due, array_append(due, day))
    )"""
    patient_days = patients.withColumn("due", F.expr(due_dates_sql)).selectExpr(
        "patient_id", "due", "inline(days)"
    )
    return (
        patient_days.groupBy(
            "patient_id",
            F.expr("size(filter(due, day -> day <= admit_date)) AS screen_number"),
        )
        .agg(
            F.expr("min(opening) AS required"),
            F.expr("sum(visits) AS covered_visits"),
            F.expr("sum(scores) AS recorded_scores"),
        )
        .select(
            "required.visit_id",
            "patient_id",
            "required.admit_ts",
            "screen_number",
            "required.scored",
            "covered_visits",
            "recorded_scores",
        )
    )
