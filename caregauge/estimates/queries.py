"""Entry points that compute estimates and samples from a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from caregauge.estimates import sampling, sketches
from caregauge.history.summary import visit_summary
from caregauge.sources.storage import output_folder, write_table
from caregauge.sources.tables import Site


def approx_patient_reach(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct patients seen and scored per clinic and month, with subtotals, from persisted sketches."""
    monthly_sketches = sketches.reach_sketches(
        visit_summary(Site.from_folder(spark, folder))
    )
    return sketches.estimate_patient_reach(
        write_table(monthly_sketches, output_folder(spark, output, "reach_sketches"))
    )


def approx_charting_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the lag from admission to document creation, per clinic and document name."""
    return sketches.compute_lag_percentiles(
        sketches.compute_charting_lags(Site.from_folder(spark, folder))
    )


def approx_comment_terms(
    spark: SparkSession, folder: str, min_share: float = 0.005
) -> DataFrame:
    """Find the most frequent words in screening comments."""
    return sketches.frequent_comment_terms(Site.from_folder(spark, folder), min_share)


def chart_review_sample(
    spark: SparkSession, folder: str, per_stratum: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified random sample of scored and unscored visits per clinic and month."""
    return sampling.chart_review_sample(
        visit_summary(Site.from_folder(spark, folder)), per_stratum, seed
    )
