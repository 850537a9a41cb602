"""Data quality checks over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from caregauge.audit.base import AuditBase
from caregauge.period import DEFAULT_PERIOD, Period
from caregauge.quality import answers, drift, tables, visits
from caregauge.sources.storage import output_folder, write_table
from caregauge.sources.tables import Site


def source_validation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate each source table's schema and write a report of its duplicate, null and blank counts."""
    report = tables.profile_sources(Site.from_folder(spark, folder))
    return write_table(report, output_folder(spark, output, "validation"))


def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and orphaned references for each foreign key."""
    return tables.broken_links(Site.from_folder(spark, folder))


def cohort_attrition(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count the visits excluded by each cohort rule."""
    return visits.cohort_attrition(Site.from_folder(spark, folder), period)


def identifier_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return MRNs, patient ids and visit numbers that don't map one-to-one."""
    return visits.identifier_conflicts(Site.from_folder(spark, folder)["visits"])


def report_row_fanout(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return visit numbers that fan out to multiple report rows, with the contributing factors."""
    return visits.report_row_fanout(
        AuditBase.of(Site.from_folder(spark, folder), period).materialized()
    )


def malformed_answers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine scores and yes/no answers that are blank, non-numeric or out of range."""
    malformed = answers.malformed_answers(Site.from_folder(spark, folder))
    return write_table(malformed, output_folder(spark, output, "quarantine"))


def answer_label_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the checklist labels in use, including those without a report column."""
    return answers.answer_label_inventory(Site.from_folder(spark, folder))


def document_match_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count the questionnaire entries that pass and fail each document matching rule."""
    return answers.document_match_losses(Site.from_folder(spark, folder))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents that duplicate the answers of an earlier document for the same visit."""
    return answers.duplicate_documents(Site.from_folder(spark, folder))


def source_drift_monitor(
    spark: SparkSession,
    folder: str,
    baseline_months: int = 3,
    threshold: float = 0.1,
    output: str | None = None,
) -> DataFrame:
    """Compare each month's distribution of codes and names with earlier months and write a drift report."""
    site = Site.from_folder(spark, folder)
    report_folder = output_folder(spark, output, "drift_warnings")
    return drift.monitor_drift(site, report_folder, baseline_months, threshold)
