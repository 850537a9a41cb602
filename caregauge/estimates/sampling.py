"""Visit sampling for validating the audit by manual chart review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregauge.functions.dates import month_start
from caregauge.sources.storage import materialize

STRATUM_COLUMNS = ["location_id", "admit_month", "scored"]


def chart_review_sample(summary: DataFrame, per_stratum: int, seed: int) -> DataFrame:
    """Sample up to ``per_stratum`` visits from ``visit_summary`` per clinic, month and scored status.

    Selects the visits with the lowest seeded hash, so the sample depends only on the seed and
    the IDs. Spark applies the limit within each task before the shuffle. ``weight`` is the number
    of visits that each sampled visit represents.
    """
    admit_month = month_start("admit_ts").alias("admit_month")
    visits = summary.select(
        "visit_id",
        "location_id",
        admit_month,
        F.expr("int(score IS NOT NULL) AS scored"),
    )
    visits = materialize(visits, "strata")
    sample_window = Window.partitionBy(*STRATUM_COLUMNS).orderBy(
        F.xxhash64(F.lit(seed), "visit_id"), "visit_id"
    )
    sampled = visits.withColumn("draw", F.row_number().over(sample_window)).filter(
        f"draw <= {per_stratum}"
    )
    sizes = visits.groupBy(*STRATUM_COLUMNS).agg(F.expr("count(*) AS stratum_visits"))
    weight_sql = f"stratum_visits / least(stratum_visits, {per_stratum}) AS weight"
    return sampled.join(sizes, STRATUM_COLUMNS).selectExpr(
        "visit_id", *STRATUM_COLUMNS, "stratum_visits", weight_sql
    )
