"""Patient history queries over all dates, run directly against a folder of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caregauge.history import acute_care, coverage, monitoring, progress, summary
from caregauge.period import DEFAULT_AS_OF
from caregauge.sources.storage import materialize
from caregauge.sources.tables import Site


def visit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one cleaned row per eligible visit, with its score, band, and attested and declined flags."""
    return summary.visit_summary(Site.from_folder(spark, folder))


def visit_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each visit is covered by a screen in its lookback window."""
    site = Site.from_folder(spark, folder)
    visits = summary.visit_summary(site).drop(
        "provider_name", "care_level_code", "band"
    )
    return coverage.visit_lookback(
        materialize(visits, "summary"), site.policy.lookback_days
    )


def attestation_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count attestations of a recent screen that have no supporting score, per clinic and provider."""
    site = Site.from_folder(spark, folder)
    visits = summary.visit_summary(site).filter("attested = 1 OR score IS NOT NULL")
    visits = visits.select(
        "patient_id", "location_id", "provider_name", "admit_ts", "score", "attested"
    )
    return coverage.attestation_check(
        materialize(visits, "summary"), site.policy.lookback_days
    )


def lookback_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each clinic's coverage across lookback lengths."""
    return coverage.lookback_sensitivity(
        visit_summary(spark, folder), coverage.COMPARED_LOOKBACKS
    )


def patients_due(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the patients who are due for a screen on ``as_of``."""
    site = Site.from_folder(spark, folder)
    return coverage.patients_due(
        summary.visit_summary(site), as_of, site.policy.lookback_days
    )


def coverage_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's contiguous intervals of screening coverage."""
    site = Site.from_folder(spark, folder)
    return coverage.coverage_intervals(
        summary.visit_summary(site), site.policy.lookback_days
    )


def required_screen_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each patient's minimal required screening schedule with the recorded screens."""
    site = Site.from_folder(spark, folder)
    return coverage.required_screen_schedule(
        summary.visit_summary(site), site.policy.lookback_days
    )


def last_score_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit with the patient's most recent prior score."""
    return progress.last_score_as_of(visit_summary(spark, folder))


def unscored_streaks(
    spark: SparkSession, folder: str, shortest: int = progress.MIN_STREAK_LENGTH
) -> DataFrame:
    """Find each patient's runs of consecutive unscored visits."""
    return progress.unscored_streaks(visit_summary(spark, folder), shortest)


def time_to_first_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each clinic's Kaplan-Meier curve of days from first visit to first score."""
    return progress.time_to_first_score(visit_summary(spark, folder))


def score_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the score trend of each patient with two or more screens."""
    return progress.score_trajectory(visit_summary(spark, folder))


def band_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count transitions between severity bands across consecutive screens."""
    return progress.band_transitions(visit_summary(spark, folder))


def high_score_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each high score was followed by a visit and a new screen."""
    site = Site.from_folder(spark, folder)
    visits = summary.visit_summary(site).select(
        "visit_id", "patient_id", "admit_ts", "score"
    )
    return progress.high_score_followup(
        materialize(visits, "summary"), site.policy.lookback_days
    )


def screening_control_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each clinic's weekly screening rate and flag weeks outside its control limits."""
    return monitoring.screening_control_chart(visit_summary(spark, folder))


def provider_case_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each provider's observed and expected scored visits, adjusting for clinic and care level."""
    return monitoring.provider_case_mix(visit_summary(spark, folder))


def acute_care_by_distress(spark: SparkSession, folder: str) -> DataFrame:
    """Compute days with an emergency or inpatient admission per 1,000 patient-days, by clinic and severity band."""
    site = Site.from_folder(spark, folder)
    return acute_care.compute_acute_care_rates(
        summary.visit_summary(site), site["visits"], site.policy
    )
