"""Patient identity queries, run directly against a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from caregauge.history.summary import visit_summary
from caregauge.identity import persons
from caregauge.identity.record_history import RecordHistory
from caregauge.period import DEFAULT_PERIOD, Period
from caregauge.sources.storage import output_folder
from caregauge.sources.tables import Site


def patient_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster patient IDs into persons by linking them transitively through shared MRNs."""
    return persons.patient_identity_clusters(Site.from_folder(spark, folder)["visits"])


def merged_patient_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Flag visits that appear unscreened only because the person's history is split across patient IDs."""
    site = Site.from_folder(spark, folder)
    return persons.merged_patient_lookback(
        visit_summary(site), site["visits"], site.policy.lookback_days
    )


def patient_record_history(
    spark: SparkSession,
    folder: str,
    period: Period = DEFAULT_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Merge all visits into the effective-dated history of each patient's record.

    If no history exists yet, it is first initialized from the visits in ``period``.
    """
    visits = Site.from_folder(spark, folder)["visits"]
    history = RecordHistory(spark, output_folder(spark, output, "record_history"))
    if not history.exists():
        history.merge(
            visits.filter(
                visits["admit_ts"].cast("date").between(period.start, period.end)
            )
        )
    history.merge(visits)
    return history.read()
