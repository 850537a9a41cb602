"""Standalone queries that compute each audit step directly from a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregauge.audit import cohort, extracts, patients, screening
from caregauge.audit.answers import get_all_answers
from caregauge.audit.base import AuditBase
from caregauge.audit.layout import to_compact_report
from caregauge.period import DEFAULT_PERIOD, Period
from caregauge.questionnaire import (
    ATTESTED,
    COMMENT,
    DECLINED,
    EMOTIONAL,
    FAMILY,
    ITEMS_BY_CHART,
    ITEMS_BY_NAME,
    NUMERIC_ITEMS,
    PHYSICAL,
    PRACTICAL,
    SCORE,
)
from caregauge.sources.storage import materialize, output_folder, write_table
from caregauge.sources.tables import Site


def _load_audit_base(
    spark: SparkSession, folder: str, period: Period, item: str
) -> AuditBase:
    return AuditBase.of(Site.from_folder(spark, folder), period, items=[item])


def _load_checklist_indicators(
    spark: SparkSession, folder: str, period: Period, item: str
) -> DataFrame:
    return extracts.build_checklist_indicators(
        _load_audit_base(spark, folder, period, item).cohort_answers(), item
    ).drop("period")


def _load_yes_no_answers(
    spark: SparkSession, folder: str, period: Period, item: str, output: str | None
) -> DataFrame:
    answers = materialize(
        _load_audit_base(spark, folder, period, item).cohort_answers(), item
    )
    write_table(
        extracts.unreadable_answers(answers),
        output_folder(spark, output, f"unreadable_{item}_answers"),
    )
    return answers


def service_specialties(spark: SparkSession, folder: str) -> DataFrame:
    """Return each service with its group, subgroup and specialty suffix."""
    return cohort.get_service_specialties(Site.from_folder(spark, folder))


def visit_cohort(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the audited visits with their clinic, service and specialty."""
    return cohort.visit_cohort(Site.from_folder(spark, folder), period).drop("period")


def answers_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per answer to the items that qualify only on a clinic record."""
    return get_all_answers(Site.from_folder(spark, folder), ITEMS_BY_NAME)


def answers_by_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per physical problem or comment in each visit's own chart."""
    return get_all_answers(Site.from_folder(spark, folder), ITEMS_BY_CHART)


def stress_scores(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the cohort's scores per visit and document timestamp."""
    return extracts.stress_scores(
        _load_audit_base(spark, folder, period, SCORE).cohort_answers()
    ).drop("period")


def period_screen_count(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each patient's screen count for the period, in descending order."""
    scores = extracts.stress_scores(
        _load_audit_base(spark, folder, period, SCORE).cohort_answers()
    )
    return (
        patients.period_screen_count(scores)
        .drop("period")
        .orderBy(F.desc("period_count"))
    )


def first_screen(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the clinic, specialty and score of each patient's first screen in the period."""
    base = _load_audit_base(spark, folder, period, SCORE)
    return patients.first_screen(
        base.cohort, extracts.stress_scores(base.cohort_answers())
    ).drop("period")


def lookback_screen_count(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count the scores in each visit's lookback window, and sum the counts per patient."""
    return patients.lookback_screen_count(
        _load_audit_base(spark, folder, period, SCORE)
    ).drop("period")


def score_bands(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the severity band of each patient's first score."""
    return patients.assign_score_bands(first_screen(spark, folder, period))


def practical_problems(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each visit's practical checklist indicators and their total."""
    return _load_checklist_indicators(spark, folder, period, PRACTICAL)


def family_problems(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each visit's family checklist indicators and their total."""
    return _load_checklist_indicators(spark, folder, period, FAMILY)


def emotional_problems(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each visit's emotional checklist indicators and their total; spiritual concerns are reported separately."""
    return _load_checklist_indicators(spark, folder, period, EMOTIONAL)


def physical_problems(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each visit's physical checklist indicators and their total."""
    return _load_checklist_indicators(spark, folder, period, PHYSICAL)


def attested_screen(
    spark: SparkSession,
    folder: str,
    period: Period = DEFAULT_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Return whether staff attested a recent screen at each visit, and write unparseable answers to a table."""
    return extracts.attested_screen(
        _load_yes_no_answers(spark, folder, period, ATTESTED, output)
    ).drop("period")


def screening_declined(
    spark: SparkSession,
    folder: str,
    period: Period = DEFAULT_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Return whether the patient declined screening at each visit, and write unparseable answers to a table."""
    return extracts.screening_declined(
        _load_yes_no_answers(spark, folder, period, DECLINED, output)
    ).drop("period")


def screening_comments(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the cohort's screening comments per visit and document timestamp."""
    return extracts.screening_comments(
        _load_audit_base(spark, folder, period, COMMENT).cohort_answers()
    ).drop("period")


def visit_screening(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each visit with all its answers, its patient's history and its screening status."""
    base = AuditBase.of(Site.from_folder(spark, folder), period).materialized()
    return to_compact_report(screening.visit_screening(base).drop("period"))


def unreadable_answers(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the cohort's scores and yes/no answers that fail numeric parsing, with their visit."""
    base = AuditBase.of(Site.from_folder(spark, folder), period, items=NUMERIC_ITEMS)
    return extracts.unreadable_answers(base.cohort_answers())
