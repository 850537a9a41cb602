"""Alternative audit metrics based on charting time, shared charts, or each visit's own lookback window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.audit.answers import get_required_answer_tables, get_visit_answers
from caregauge.audit.base import AuditBase
from caregauge.audit.cohort import COHORT_TABLES, visit_cohort
from caregauge.audit.patients import (
    FIRST_SCREEN_SQL,
    get_score_date_ranges,
    sum_over_windows,
)
from caregauge.audit.verdicts import compute_cohort_verdicts
from caregauge.functions.dates import first_window_date, last_window_date
from caregauge.functions.scores import parse_numeric_answer
from caregauge.history.coverage import COVERED_SQL, with_window_totals
from caregauge.history.summary import VISIT_IDS, outcome_aggregates
from caregauge.period import Period
from caregauge.questionnaire import SCORE
from caregauge.sources.storage import materialize
from caregauge.sources.tables import Site


def first_screen_by_time(scores: DataFrame) -> DataFrame:
    """Compare each patient's earliest charted screen with the first screen reported by the audit."""
    earliest_screen_sql = """min(struct(created_ts, visit_number, score, clinic))
        FILTER (WHERE created_ts IS NOT NULL AND score IS NOT NULL)"""
    patients = scores.groupBy("mrn").agg(
        F.expr(f"{earliest_screen_sql} AS earliest"),
        F.expr(f"{FIRST_SCREEN_SQL} AS reported"),
    )
    return patients.filter("mrn IS NOT NULL AND earliest IS NOT NULL").selectExpr(
        "mrn",
        "earliest.created_ts AS earliest_ts",
        "earliest.clinic AS earliest_clinic",
        "earliest.score AS earliest_score",
        "reported.first_clinic",
        "reported.first_score",
        "int(NOT (earliest.clinic <=> reported.first_clinic AND earliest.score <=> reported.first_score)) AS differs",
    )


def lookback_by_charting_time(base: AuditBase) -> DataFrame:
    """Return the lookback count and a stricter count that also requires the document to be created in the window."""
    admit_ranges = get_score_date_ranges(base).withColumn("charted_count", F.lit(0))
    charted_ranges = admit_ranges.filter("created_ts IS NOT NULL").withColumns(
        {
            "first_date": F.greatest("first_date", first_window_date("created_ts")),
            "last_date": F.least(
                "last_date", last_window_date("created_ts", base.policy.lookback_days)
            ),
            "charted_count": F.col("lookback_count"),
            "lookback_count": F.lit(0),
        }
    )
    return sum_over_windows(
        base.cohort,
        admit_ranges.unionByName(charted_ranges),
        "lookback_count",
        "charted_count",
    )


def same_chart_scores(site: Site, period: Period) -> DataFrame:
    """Find cohort visits with a same-day score recorded in the same chart under a different visit.

    Score documents are counted per chart and day, then the visit's own documents are subtracted.
    This avoids joining each visit to the documents of other visits.
    """
    site.open(*COHORT_TABLES, *get_required_answer_tables([SCORE]))
    scores = get_visit_answers(
        site, site["visits"], [SCORE], document_columns=["chart_id", "created_ts"]
    )
    documents = scores.filter("value IS NOT NULL").select(
        "document_id", *VISIT_IDS, "chart_id", "created_ts"
    )
    candidate_dates = F.sequence(
        first_window_date("created_ts"), F.to_date("created_ts")
    )
    documents = materialize(documents.distinct(), "score-documents").withColumn(
        "near_dates", candidate_dates
    )

    chart_day_key = ["patient_id", "chart_id", "admit_date"]
    daily_counts = (
        documents.withColumn("admit_date", F.explode("near_dates"))
        .groupBy(*chart_day_key)
        .count()
    )
    visits = (
        visit_cohort(site, period)
        .select("visit_id", *chart_day_key)
        .distinct()
        .join(daily_counts, chart_day_key)
    )
    visit_documents = documents.selectExpr(
        "visit_id", "document_id", "chart_id AS filed_chart", "near_dates"
    )
    own_match_count_sql = (
        "count_if(filed_chart = chart_id AND array_contains(near_dates, admit_date))"
    )
    return (
        visits.join(visit_documents, "visit_id", "left")
        .groupBy("visit_id", *chart_day_key)
        .agg(
            F.expr(f"max(count) - {own_match_count_sql} AS other_documents"),
            F.expr("count(document_id) AS own_documents"),
        )
        .filter("other_documents > 0")
    )


def compliance_overstatement(base: AuditBase) -> DataFrame:
    """Compare visits the audit counts as screened with those covered in their own lookback window, per clinic.

    The audit credits all of a patient's visits with any of their screens, and counts unparseable
    scores as screens; ``overstatement`` is the resulting increase in the clinic's rate. Visits without
    a patient ID have no window and are excluded.
    """
    answers = base.answers.select(
        *VISIT_IDS, "admit_ts", "item", parse_numeric_answer().alias("number")
    )
    with_unanswered = answers.unionByName(
        base.cohort.select(*VISIT_IDS, "admit_ts"), allowMissingColumns=True
    )
    summary = materialize(
        with_unanswered.groupBy(*VISIT_IDS, "admit_ts").agg(*outcome_aggregates()),
        "summary",
    )
    coverage = with_window_totals(
        summary, "patient_id", base.policy.lookback_days
    ).selectExpr("visit_id", COVERED_SQL)

    audited = (
        compute_cohort_verdicts(base)
        .groupBy("visit_id", "current_location")
        .agg(F.expr("max(screened) AS screened"))
    )
    verdicts = audited.join(coverage, "visit_id")
    return verdicts.groupBy("current_location").agg(
        F.expr("count(*) AS visit_count"),
        F.expr("sum(screened) AS screened_visits"),
        F.expr("sum(covered) AS covered_visits"),
        F.expr("count_if(screened > covered) AS screened_not_covered"),
        F.expr("count_if(covered > screened) AS covered_not_screened"),
        F.expr("avg(screened - covered) AS overstatement"),
    )
