"""Patient score progression over time. Every function takes the output of ``visit_summary``.

Each patient's visits are ordered by admit time, with visit ID as the tiebreaker.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregauge.history.coverage import PATIENT_DAY_KEY, with_admit_date
from caregauge.operators.calendar import daily_window
from caregauge.operators.sequences import find_runs, with_latest_before, with_previous
from caregauge.questionnaire import MODERATE

# Slopes below this magnitude are treated as floating-point error.
FLAT_SLOPE_TOLERANCE = 1e-9
MIN_STREAK_LENGTH = 3


def with_previous_screen(summary: DataFrame, *columns: str) -> DataFrame:
    """Return scored visits with a ``previous`` struct containing ``columns`` from the patient's previous screen."""
    return with_previous(
        summary.filter("score IS NOT NULL"),
        "patient_id",
        "admit_ts",
        "visit_id",
        columns,
    )


def last_score_as_of(summary: DataFrame) -> DataFrame:
    """Return each visit with the patient's latest strictly earlier score, its age in days and the score change."""
    screen = F.expr("if(score IS NULL, NULL, struct(admit_ts, visit_id, score))")
    return with_latest_before(
        summary, "patient_id", "admit_ts", "visit_id", screen
    ).selectExpr(
        "visit_id",
        "patient_id",
        "admit_ts",
        "score",
        "latest.visit_id AS last_visit_id",
        "latest.score AS last_score",
        "datediff(to_date(admit_ts), to_date(latest.admit_ts)) AS days_since",
        "score - latest.score AS score_change",
    )


def unscored_streaks(summary: DataFrame, shortest: int) -> DataFrame:
    """Find each patient's runs of at least ``shortest`` consecutive unscored visits."""
    visits = summary.withColumn("unscored", F.expr("score IS NULL"))
    sum_columns = {"declined_visits": "declined", "attested_visits": "attested"}
    streaks = find_runs(
        visits, "patient_id", "admit_ts", "visit_id", "unscored", sum_columns
    )
    return streaks.filter(f"unscored AND length >= {shortest}").selectExpr(
        "first_tie AS first_visit_id",
        "patient_id",
        "first_time AS first_admit_ts",
        "last_time AS last_admit_ts",
        "length AS visit_count",
        *sum_columns,
        "int(is_last) AS still_open",
    )


def time_to_first_score(summary: DataFrame) -> DataFrame:
    """Compute a Kaplan-Meier curve of days to first score, grouped by the clinic of the patient's first visit.

    Patients who were never scored are censored at their last visit.
    """
    patients = summary.groupBy("patient_id").agg(
        F.expr("min(struct(admit_ts, visit_id, location_id)) AS opening"),
        F.expr("min(if(score IS NULL, NULL, admit_ts)) AS scored_ts"),
        F.expr("max(admit_ts) AS last_ts"),
    )
    duration = F.expr(
        "datediff(to_date(coalesce(scored_ts, last_ts)), to_date(opening.admit_ts)) AS elapsed_days"
    )
    event_table = patients.groupBy(
        F.expr("opening.location_id AS location_id"), duration
    ).agg(
        F.expr("count(scored_ts) AS scored"),
        F.expr("count_if(scored_ts IS NULL) AS censored"),
    )
    clinic_window = Window.partitionBy("location_id")
    at_risk = F.expr("sum(scored + censored)").over(
        clinic_window.orderBy(F.desc("elapsed_days"))
    )
    curve = event_table.select(
        "location_id", "elapsed_days", at_risk.alias("at_risk"), "scored", "censored"
    )
    survival_probability = F.product(F.expr("1 - scored / at_risk")).over(
        clinic_window.orderBy("elapsed_days")
    )
    return curve.withColumn("unscored_share", survival_probability)


def score_trajectory(summary: DataFrame) -> DataFrame:
    """Compute the first, last, highest and mean score, largest step and trend per patient with two or more screens."""
    slope_sql = "30 * regr_slope(score, unix_date(to_date(admit_ts)))"
    return (
        with_previous_screen(summary, "score")
        .groupBy("patient_id")
        .agg(
            F.expr("count(*) AS screens"),
            F.expr("max(if(previous IS NULL, score, NULL)) AS first_score"),
            F.expr("max_by(score, struct(admit_ts, visit_id)) AS last_score"),
            F.expr("max(score) AS highest_score"),
            F.expr("avg(score) AS mean_score"),
            F.expr("max(score - previous.score) AS largest_step"),
            F.expr(
                f"if(abs({slope_sql}) < {FLAT_SLOPE_TOLERANCE}, 0, {slope_sql}) AS slope_per_30_days"
            ),
        )
        .filter("screens > 1")
    )


def band_transitions(summary: DataFrame) -> DataFrame:
    """Count transitions between severity bands across consecutive screens."""
    screen_pairs = with_previous_screen(summary, "band", "admit_ts").filter(
        "previous IS NOT NULL"
    )
    transitions = screen_pairs.groupBy(
        F.expr("previous.band AS from_band"), F.expr("band AS to_band")
    ).agg(
        F.expr("count(*) AS transitions"),
        F.expr("count(DISTINCT patient_id) AS patients"),
        F.expr(
            "avg(datediff(to_date(admit_ts), to_date(previous.admit_ts))) AS mean_days"
        ),
    )
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_band")
    )
    return transitions.select(
        "from_band",
        "to_band",
        "transitions",
        "patients",
        share.alias("from_share"),
        "mean_days",
    )


def high_score_followup(summary: DataFrame, within_days: int) -> DataFrame:
    """Check whether each score above the lowest band had a follow-up visit and screen within ``within_days``.

    Reads the summary twice, so materialize it first.
    """
    visits = with_admit_date(summary)
    daily = visits.groupBy(*PATIENT_DAY_KEY).agg(
        F.expr("count(*) AS visits"),
        F.expr(
            "min(if(score IS NULL, NULL, struct(admit_ts, visit_id, score))) AS screen"
        ),
        F.expr(f"any(score >= {MODERATE.low}) AS has_high_score"),
    )
    window = daily_window("patient_id").rangeBetween(1, within_days)
    followups = daily.withColumns(
        {"visits": F.sum("visits").over(window), "screen": F.min("screen").over(window)}
    )
    return (
        visits.filter(f"score >= {MODERATE.low}")
        .join(followups.filter("has_high_score"), PATIENT_DAY_KEY)
        .selectExpr(
            "visit_id",
            "patient_id",
            "admit_ts",
            "score",
            "coalesce(visits, 0) AS followup_visits",
            "screen.score AS next_score",
            "datediff(to_date(screen.admit_ts), admit_date) AS days_to_next",
            """CASE
                WHEN screen IS NOT NULL THEN 'rescreened' WHEN visits > 0 THEN 'seen_unscored' ELSE 'not_seen'
            END AS outcome""",
        )
    )
