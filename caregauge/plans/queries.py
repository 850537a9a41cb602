"""Audit jobs over a folder of source tables. Each writes its result under ``output`` and returns the stored data."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from caregauge.audit.layout import to_compact_report, compact_from_published
from caregauge.operators.bloom import bloom_anti_join
from caregauge.period import DEFAULT_AS_OF, DEFAULT_PERIOD, DEFAULT_RUN_DATE, Period
from caregauge.plans.curation import load_curated
from caregauge.plans.late_charting import StoredAudit, late_documents
from caregauge.plans.marts import refresh_histories, refresh_scorecards, table_sizes
from caregauge.plans.publish import backfill_months, export_audit, run_audit, run_weekly
from caregauge.plans.research import release_histories
from caregauge.plans.stages import StagedAudit
from caregauge.plans.star_schema import ScreeningMart, mart_summary
from caregauge.sources.schemas import TABLES
from caregauge.sources.storage import materialize, output_folder
from caregauge.sources.tables import Site

# This secret is public, so it is only suitable for temporary demo releases.
DEMO_SECRET = "sample-study"


def audit_report(
    spark: SparkSession,
    folder: str,
    period: Period = DEFAULT_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Run the full audit and return each visit with its answers, compliance flags and severity bands."""
    site = Site.from_folder(spark, folder)
    return compact_from_published(
        run_audit(site, period.start, period.end, output_folder(spark, output, "audit"))
    )


def audit_stage_tables(
    spark: SparkSession,
    folder: str,
    period: Period = DEFAULT_PERIOD,
    output: str | None = None,
    stage: str | None = None,
    rerun: bool = False,
) -> DataFrame:
    """Run all unfinished audit stages, or only the given one, and return row and patient counts per stage."""
    audit = StagedAudit(
        Site.from_folder(spark, folder), period, output_folder(spark, output, "stages")
    )
    if stage is None:
        audit.run(rerun=rerun)
    else:
        audit.run_stage(stage)
    return audit.sizes()


def audit_monthly_backfill(
    spark: SparkSession,
    folder: str,
    first_month: date = DEFAULT_PERIOD.start,
    last_month: date = DEFAULT_PERIOD.end,
    output: str | None = None,
    rerun: bool = False,
    months_per_pass: int = 12,
) -> DataFrame:
    """Backfill a separate audit for each month in a range, skipping already stored months by default."""
    site = Site.from_folder(spark, folder)
    output_path = output_folder(spark, output, "monthly")
    reports = backfill_months(
        site,
        first_month,
        last_month,
        output_path,
        rerun=rerun,
        months_per_pass=months_per_pass,
    )
    return compact_from_published(reports, "report_month")


def audit_last_week(
    spark: SparkSession,
    folder: str,
    run_date: date | None = DEFAULT_RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Audit the seven days before the run date and add the result to the run history."""
    site = Site.from_folder(spark, folder)
    return compact_from_published(
        run_weekly(site, output_folder(spark, output, "weekly"), run_date), "run_date"
    )


def audit_report_export(
    spark: SparkSession,
    folder: str,
    period: Period = DEFAULT_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Export the audit as CSV files, with one folder per clinic."""
    site = Site.from_folder(spark, folder)
    return compact_from_published(
        export_audit(site, period, output_folder(spark, output, "export"))
    )


def audit_late_charting_merge(
    spark: SparkSession,
    folder: str,
    period: Period = DEFAULT_PERIOD,
    output: str | None = None,
    late_hours: int = 72,
) -> DataFrame:
    """Merge late-arriving documents into an audit stored without them, and flag the changed rows."""
    site = Site.from_folder(spark, folder)
    site.open(*TABLES)
    late_docs = materialize(late_documents(site, late_hours), "late-documents")
    audit = StoredAudit(spark, period, output_folder(spark, output, "late_charting"))
    if not audit.exists():
        on_time_docs = bloom_anti_join(
            site["clinical_documents"], late_docs, "document_id"
        )
        audit.create(site.with_tables(clinical_documents=on_time_docs))
    audit.merge(site, late_docs)
    return to_compact_report(audit.read())


def scorecard_tables(
    spark: SparkSession,
    folder: str,
    period: Period = DEFAULT_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Write all scorecards for a period from a single audit, and return the size of each table."""
    site = Site.from_folder(spark, folder)
    return table_sizes(
        refresh_scorecards(site, period, output_folder(spark, output, "scorecards"))
    )


def history_tables(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Write the visit summary and its derived follow-up tables, and return the size of each table."""
    site = Site.from_folder(spark, folder)
    return table_sizes(
        refresh_histories(site, as_of, output_folder(spark, output, "histories"))
    )


def screening_data_mart(
    spark: SparkSession,
    folder: str,
    load_from: date = DEFAULT_RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Load visits from a date onward into the dashboard star schema, first backfilling earlier ones if it is new."""
    site = Site.from_folder(spark, folder)
    mart = ScreeningMart(spark, output_folder(spark, output, "mart"))
    summary = None
    if not mart.loads():
        summary = materialize(mart_summary(site), "summary")
        mart.load(site, last_day=load_from - timedelta(days=1), summary=summary)
    mart.load(site, first_day=load_from, summary=summary)
    return mart.visits()


def curated_source_load(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Load curated tables, quarantine duplicate, orphaned and misfiled rows, and count loaded and quarantined rows."""
    return load_curated(
        Site.from_folder(spark, folder), output_folder(spark, output, "curated"), ranges
    )


def research_extract(
    spark: SparkSession,
    folder: str,
    secret: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish pseudonymized patient screening histories, without names, dates or free text."""
    secret = DEMO_SECRET if secret is None else secret
    if output and secret == DEMO_SECRET:
        raise ValueError("a release that is kept needs a secret of its own")
    return release_histories(
        Site.from_folder(spark, folder),
        secret,
        output_folder(spark, output, "research"),
    )
