"""Incrementally update a stored audit with late-arriving documents."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregauge.audit.answers import (
    CONDENSED_SCHEMA,
    aggregate_visit_answers,
    prefilter_site_by_visits,
)
from caregauge.audit.base import VISIT_KEY, AuditBase
from caregauge.audit.cohort import get_lookback_visits, prefilter_site_by_periods
from caregauge.audit.layout import REPORT_COLUMNS, REPORT_SCHEMA
from caregauge.audit.patients import PATIENT_KEY, build_patient_history
from caregauge.audit.report import audit_report
from caregauge.audit.screening import VISIT_NUMBER_KEY
from caregauge.operators.bloom import bloom_prefilter
from caregauge.operators.joins import distinct_keys, salted_join
from caregauge.period import Period
from caregauge.questionnaire import ITEMS, SCORE
from caregauge.session import run_concurrently
from caregauge.sources.storage import materialize, write_table
from caregauge.sources.tables import Site
from caregauge.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def late_documents(site: Site, hours: int) -> DataFrame:
    """Return the document_id and visit_id of documents created more than ``hours`` after their visit's admission."""
    admissions = site["visits"].select("visit_id", "admit_ts").distinct()
    joined = site["clinical_documents"].join(admissions, "visit_id")
    return (
        joined.filter(f"created_ts > admit_ts + INTERVAL {hours} HOUR")
        .select("document_id", "visit_id")
        .distinct()
    )


def _filter_by_visits(df: DataFrame, visits: DataFrame) -> DataFrame:
    return df.join(distinct_keys(visits, "visit_id"), "visit_id", "left_semi")


def _filter_by_patients(cohort: DataFrame, patients: DataFrame) -> DataFrame:
    patient_keys = materialize(patients.select(*PATIENT_KEY).distinct(), "records")
    candidates = bloom_prefilter(cohort, patient_keys, *PATIENT_KEY)
    return salted_join(
        candidates, patient_keys, PATIENT_KEY, "left_semi", spread_by=["visit_id"]
    )


def affected_visits(cohort: DataFrame, changed_answers: DataFrame) -> DataFrame:
    """Return the cohort rows whose report rows may depend on the changed answers.

    An answer affects every visit with the same visit number. A score also affects all visits under
    the patient's medical record numbers and, in turn, any visits that share their visit numbers.
    """
    rescored_patients = distinct_keys(
        changed_answers.filter(f"item = '{SCORE}'"), "patient_id"
    )
    patient_keys = (
        cohort.select("patient_id", *PATIENT_KEY)
        .distinct()
        .join(rescored_patients, "patient_id", "left_semi")
    )
    changed_visits = _filter_by_visits(
        bloom_prefilter(cohort, changed_answers, "visit_id"), changed_answers
    )
    visit_numbers = materialize(
        distinct_keys(
            changed_visits.unionByName(_filter_by_patients(cohort, patient_keys)),
            *VISIT_NUMBER_KEY,
        ),
        "numbers",
    )
    candidates = bloom_prefilter(
        cohort.filter("visit_number IS NOT NULL"), visit_numbers, *VISIT_NUMBER_KEY
    )
    return candidates.join(visit_numbers, VISIT_NUMBER_KEY, "left_semi")


def mark_revised(report: DataFrame, first_version: DataFrame) -> DataFrame:
    """Add ``revised``: 0 if the first version has an identical row for the visit, otherwise 1."""
    # Struct equality is null-safe for the fields, unlike comparing the columns directly.
    content = f"struct({', '.join(REPORT_COLUMNS)}) AS content"
    baseline = (
        first_version.selectExpr("visit_id", content)
        .distinct()
        .withColumn("known", F.lit(True))
    )
    joined = report.selectExpr("visit_id", content).join(
        baseline, ["visit_id", "content"], "left"
    )
    return joined.selectExpr("content.*", "visit_id", "int(known IS NULL) AS revised")


class StoredAudit:
    """One period's report, stored in ``<folder>/<start>_<end>`` with its underlying cohort and answers.

    A merge recomputes and writes only the visits that the new documents can affect, and reads only their buckets of
    the answers and the report. Readers see the previous version until the merge commits. The cohort is fixed by the
    first version.
    """

    def __init__(self, spark: SparkSession, period: Period, folder: str):
        self.spark = spark
        self.period = period
        self.folder = f"{folder}/{period}"
        self.answers = VersionedTable(
            spark,
            f"{self.folder}/answers",
            CONDENSED_SCHEMA,
            ["visit_id"],
            ["patient_id"],
            sift=True,
        )
        schema = f"{REPORT_SCHEMA}, visit_id bigint, revised int"
        self.report = VersionedTable(
            spark, f"{self.folder}/report", schema, ["visit_id"], sift=True
        )

    def exists(self) -> bool:
        return self.report.version() is not None

    def create(self, site: Site) -> None:
        """Run the audit and commit the first version."""
        if self.exists():
            raise FileExistsError(f"{self.folder} already holds an audit")
        base = AuditBase.of(site, self.period)
        cohort, answers = run_concurrently(
            self.spark,
            [
                lambda: write_table(base.cohort, f"{self.folder}/cohort"),
                lambda: self.answers.commit(base.answers, 0),
            ],
        )
        report = audit_report(AuditBase(cohort, answers, site.policy))
        self.report.commit(report.drop("period").withColumn("revised", F.lit(0)), 0)

    def merge(self, site: Site, documents: DataFrame) -> None:
        """Merge ``documents`` into the audit. Only their visit_id is read, so ``site`` must already contain them."""
        if not self.exists():
            raise FileNotFoundError(f"{self.folder} holds no audit to merge into")
        version = self.report.next_version()
        log.info("merging documents into %s as version %d", self.folder, version)
        site = prefilter_site_by_periods(site, self.period)
        visits = _filter_by_visits(
            bloom_prefilter(
                get_lookback_visits(site, self.period), documents, "visit_id"
            ),
            documents,
        )
        changed_answers = self.answers.commit(
            aggregate_visit_answers(
                prefilter_site_by_visits(site, documents, ITEMS), visits, ITEMS
            ),
            version,
        )

        cohort = self.spark.read.parquet(f"{self.folder}/cohort")
        affected = materialize(affected_visits(cohort, changed_answers), "affected")
        # Patient history is computed over all of a patient's visits, not just the affected ones.
        visit_dates = cohort.select("visit_id", "patient_id", "admit_date", *VISIT_KEY)
        patient_visits = materialize(
            _filter_by_patients(visit_dates, affected), "patients"
        )
        patient_ids = affected.select("patient_id").union(
            patient_visits.select("patient_id")
        )
        answers = materialize(self.answers.read(near=patient_ids), "answers")
        history = build_patient_history(AuditBase(patient_visits, answers, site.policy))
        report_updates = audit_report(
            AuditBase(affected, answers, site.policy), history
        )
        first_version = self.report.read(before=1, near=affected.select("visit_id"))
        self.report.commit(mark_revised(report_updates, first_version), version)

    def read(self) -> DataFrame:
        """Return the current report, including the ``revised`` flag."""
        return self.report.read().drop("visit_id")

    def superseded(self) -> list[str]:
        """List the folders a retention job may delete. The first report is kept as the baseline for ``revised``."""
        return [*self.answers.superseded(), *self.report.superseded(also_kept=[0])]
