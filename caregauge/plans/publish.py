"""Run the audit and publish its report."""

import logging
from collections.abc import Mapping
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregauge.audit.base import AuditBase
from caregauge.audit.extracts import unreadable_answers
from caregauge.audit.layout import HEADINGS, PUBLISHED_SCHEMA, published
from caregauge.audit.report import audit_report
from caregauge.period import Period, months
from caregauge.session import run_concurrently
from caregauge.sources import files
from caregauge.sources.csv_files import read_csv, write_csv
from caregauge.sources.editions import next_edition
from caregauge.sources.storage import write_table
from caregauge.sources.tables import Site
from caregauge.sources.tallies import RowCounter

log = logging.getLogger(__name__)


def run_audit(
    site: Site, start: date | None, end: date | None, folder: str
) -> DataFrame:
    """Audit ``start`` to ``end`` and return the published report as stored.

    The ``report`` and ``unreadable_answers`` tables are published atomically as the folder's ``current_snapshot``.
    The previous snapshot stays readable until then. If a concurrent run publishes first, this run's commit fails.
    """
    with next_edition(site.spark, folder) as snapshot:
        base = AuditBase.of(site, Period(start, end)).materialized()
        invalid_counter = RowCounter(answers="true")
        invalid_path = f"{snapshot}/unreadable_answers"
        report, _ = run_concurrently(
            site.spark,
            [
                lambda: write_table(
                    published(audit_report(base)), f"{snapshot}/report"
                ),
                lambda: write_table(
                    invalid_counter.of(unreadable_answers(base.cohort_answers())),
                    invalid_path,
                ),
            ],
        )
    if invalid_counter["answers"]:
        log.warning(
            "%d answers can't be read as numbers; see %s",
            invalid_counter["answers"],
            invalid_path,
        )
    return report


def export_audit(site: Site, period: Period, folder: str) -> DataFrame:
    """Export the report as CSV files, one subfolder of ``clinics`` per clinic, and read them back.

    All files are published atomically as the folder's ``current_snapshot``, so no clinic sees a partial export.
    """
    with next_edition(site.spark, folder) as snapshot:
        report = published(audit_report(AuditBase.of(site, period).materialized()))
        write_csv(
            report,
            f"{snapshot}/clinics",
            split_by=HEADINGS["current_location"],
            prefix="clinic",
        )
    return read_csv(site.spark, f"{snapshot}/clinics", PUBLISHED_SCHEMA)


class ReportArchive:
    """Published reports partitioned by date, in ``<folder>/<column>=<date>``."""

    def __init__(self, spark: SparkSession, folder: str, column: str):
        self.spark = spark
        self.folder = folder
        self.column = column

    def path(self, day: date) -> str:
        return f"{self.folder}/{self.column}={day}"

    def has(self, day: date) -> bool:
        """Return whether the partition for ``day`` has been committed."""
        return files.is_committed(self.spark, self.path(day))

    def add(self, site: Site, periods: Mapping[date, Period]) -> None:
        """Audit all ``periods`` in one pass and write each to its date partition, overwriting only those partitions."""
        for day in periods:
            files.check_replaceable(self.spark, self.path(day))
        base = AuditBase.of(site, *periods.values()).materialized()
        date_map = ", ".join(
            f"DATE '{period.start}', DATE '{day}'" for day, period in periods.items()
        )
        reports = published(
            audit_report(base).withColumn(
                self.column, F.expr(f"map({date_map})[period]")
            ),
            self.column,
        )
        writer = (
            reports.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.column)
        )
        _, nonempty_periods = run_concurrently(
            self.spark,
            [
                lambda: writer.parquet(self.folder),
                base.cohort.select("period").distinct().collect,
            ],
        )
        written_periods = {row.period for row in nonempty_periods}
        for day, period in periods.items():
            if period.start in written_periods:
                files.mark_committed(self.spark, self.path(day))
            else:
                write_table(reports.drop(self.column).limit(0), self.path(day))

    def read(self, *days: date) -> DataFrame:
        """Read the reports for ``days``, with the partition date as the first column."""
        if uncommitted := [str(day) for day in days if not self.has(day)]:
            raise FileNotFoundError(
                f"{self.folder} has no finished report for {', '.join(uncommitted)}"
            )
        reader = self.spark.read.schema(
            f"{PUBLISHED_SCHEMA}, {self.column} date"
        ).option("basePath", self.folder)
        return reader.parquet(*map(self.path, days)).selectExpr(
            self.column, f"* EXCEPT ({self.column})"
        )


def backfill_months(
    site: Site,
    first: date,
    last: date,
    folder: str,
    *,
    rerun: bool = False,
    months_per_pass: int = 12,
) -> DataFrame:
    """Backfill and return the monthly audits from the month of ``first`` through the month of ``last``.

    Committed months are skipped unless ``rerun`` is set. The sources are read once per batch rather than
    once per month, and an interruption loses at most the batch in progress.
    """
    periods = months(first, last)
    if not periods:
        raise ValueError(
            f"the last month, {last:%Y-%m}, is before the first, {first:%Y-%m}"
        )
    archive = ReportArchive(site.spark, folder, "report_month")
    for batch in batched(
        (month for month in periods if rerun or not archive.has(month.start)),
        months_per_pass,
    ):
        log.info("auditing %s", ", ".join(f"{month.start:%Y-%m}" for month in batch))
        archive.add(site, {month.start: month for month in batch})
    return archive.read(*(month.start for month in periods))


def run_weekly(site: Site, folder: str, run_date: date | None = None) -> DataFrame:
    """Audit the seven days before ``run_date`` (default: today) and write the report to that date's partition."""
    run_date = run_date or date.today()
    archive = ReportArchive(site.spark, folder, "run_date")
    archive.add(site, {run_date: Period.week_before(run_date)})
    return archive.read(run_date)
