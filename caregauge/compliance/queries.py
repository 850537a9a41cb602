"""Entry points that compute scorecards and worklists from a folder of source tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from caregauge.audit.base import AuditBase
from caregauge.audit.extracts import aggregate_checklist_bitmasks, stress_scores
from caregauge.audit.patients import assign_score_bands, aggregate_patient_screens
from caregauge.audit.verdicts import compute_cohort_verdicts
from caregauge.compliance import alternatives, filters, findings, scorecards, worklists
from caregauge.period import DEFAULT_PERIOD, Period
from caregauge.policy import CohortFilter
from caregauge.questionnaire import CHECKLISTS, COMMENT, ITEMS, NUMERIC_ITEMS, SCORE
from caregauge.sources.storage import output_folder
from caregauge.sources.tables import Site


def _load_audit_base(
    spark: SparkSession, folder: str, period: Period, items: Collection[str]
) -> AuditBase:
    return AuditBase.of(Site.from_folder(spark, folder), period, items=items)


def _load_outcomes(spark: SparkSession, folder: str, period: Period) -> DataFrame:
    """Compute verdicts without checklists and comments, which fan out report rows but do not affect outcomes."""
    return compute_cohort_verdicts(
        _load_audit_base(spark, folder, period, NUMERIC_ITEMS).materialized()
    )


def _load_visit_compliance(
    spark: SparkSession, folder: str, period: Period
) -> DataFrame:
    return scorecards.visit_compliance(_load_outcomes(spark, folder, period)).drop(
        "report_rows"
    )


def visit_compliance(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return one row per visit and clinic, with the basis for its screening status."""
    return scorecards.visit_compliance(
        compute_cohort_verdicts(
            _load_audit_base(spark, folder, period, ITEMS).materialized()
        )
    )


def clinic_monthly_compliance(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build each clinic's monthly scorecard, including its cumulative screened rate."""
    return scorecards.clinic_monthly_compliance(
        _load_visit_compliance(spark, folder, period)
    )


def provider_compliance_ranking(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Rank providers within each clinic by missed screening rate."""
    return scorecards.provider_compliance_ranking(
        _load_visit_compliance(spark, folder, period)
    )


def service_compliance_rollup(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Roll up compliance by clinic, service and specialty, with subtotals and a grand total."""
    return scorecards.service_compliance_rollup(
        _load_visit_compliance(spark, folder, period)
    )


def daily_screening_calendar(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count visits and missed screens per clinic and day, with a rolling seven-day missed rate."""
    return scorecards.daily_screening_calendar(
        _load_visit_compliance(spark, folder, period), period
    )


def completion_rule_comparison(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count the visits that satisfy each completion rule, per clinic."""
    return scorecards.completion_rule_comparison(
        _load_visit_compliance(spark, folder, period)
    )


def missed_screen_worklist(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """List visits with a missed screen, numbered in patient name order."""
    return worklists.missed_screen_worklist(_load_outcomes(spark, folder, period))


def audit_question_rows(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return one "Was the screening completed?" row per visit for the overall audit scorecard."""
    return worklists.audit_question_rows(
        _load_audit_base(spark, folder, period, [SCORE])
    )


def comment_review_queue(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """List comments entered with no problem selected, flagging those copied from an earlier visit."""
    return worklists.comment_review_queue(
        _load_audit_base(spark, folder, period, [*CHECKLISTS, COMMENT]).materialized()
    )


def severity_distribution(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count each clinic's patients by the severity band of their first screen."""
    scores = stress_scores(
        _load_audit_base(spark, folder, period, [SCORE]).cohort_answers()
    )
    return findings.severity_distribution(
        assign_score_bands(aggregate_patient_screens(scores.filter("mrn IS NOT NULL")))
    )


def problem_prevalence(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the fraction of answered checklists in which each problem is selected, per clinic."""
    return findings.problem_prevalence(
        aggregate_checklist_bitmasks(
            _load_audit_base(spark, folder, period, CHECKLISTS).cohort_answers()
        )
    )


def first_screen_by_time(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare each patient's reported first screen with their earliest charted screen."""
    return alternatives.first_screen_by_time(
        stress_scores(_load_audit_base(spark, folder, period, [SCORE]).cohort_answers())
    )


def lookback_by_charting_time(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare the lookback count with a count of only the scores that were also charted within the window."""
    return alternatives.lookback_by_charting_time(
        _load_audit_base(spark, folder, period, [SCORE]).materialized()
    ).drop("period")


def same_chart_scores(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find visits whose screen may have been recorded under another visit in the same chart."""
    return alternatives.same_chart_scores(Site.from_folder(spark, folder), period)


def compliance_overstatement(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Measure how far each clinic's screened rate exceeds the share of visits covered in their own lookback window."""
    return alternatives.compliance_overstatement(
        _load_audit_base(spark, folder, period, NUMERIC_ITEMS).materialized()
    )


def audit_filter_impact(
    spark: SparkSession,
    folder: str,
    period: Period = DEFAULT_PERIOD,
    care_levels: tuple[str, ...] = ("MedicalOncology",),
    visit_prefixes: tuple[str, ...] = ("3-", "R-"),
    services: tuple[str, ...] = (
        "Obstetrics/Gynecology",
        "Medicine",
        "Pediatrics",
        "Breast Care Center",
        "Surgery",
    ),
    output: str | None = None,
) -> DataFrame:
    """Count retained visits and changed verdicts per optional cohort filter and clinic, and save the affected visits."""
    cohort_filters = {
        "care_level": CohortFilter(kept_care_levels=care_levels),
        "visit_prefix": CohortFilter(dropped_visit_prefixes=visit_prefixes),
        "service_group": CohortFilter(dropped_services=services),
    }
    base = _load_audit_base(spark, folder, period, NUMERIC_ITEMS).materialized()
    return filters.compute_filter_impact(
        base, cohort_filters, output_folder(spark, output, "filtered_visits")
    )
