"""Predict at admission whether a visit will end without a score."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregauge.history.coverage import PATIENT_DAY_KEY, with_admit_date
from caregauge.models.logistic import MAX_ITERATIONS, fit_logistic, with_probability
from caregauge.operators.calendar import daily_window

FEATURES = (
    "clinic",
    "provider_name",
    "care_level_code",
    "last_screen",
    "unscored_share",
)
NUM_HASH_FEATURES = 2**16
L2_PENALTY = 5.0


def admission_features(summary: DataFrame, lookback_days: int) -> DataFrame:
    """Build each visit's features as of admission, along with the ``unscored`` label.

    Patient history only includes earlier days, to prevent target leakage from the visit's own answers. Reads
    ``visit_summary`` twice, so pass a materialized DataFrame.
    """
    visits = with_admit_date(summary)
    daily = visits.groupBy(*PATIENT_DAY_KEY).agg(
        F.expr("count(*) AS visits"), F.expr("count(score) AS scores")
    )
    history_window = daily_window("patient_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    history = daily.select(
        *PATIENT_DAY_KEY,
        F.sum("visits").over(history_window).alias("visits"),
        F.sum("scores").over(history_window).alias("scores"),
        F.expr("max(if(scores > 0, admit_date, NULL))")
        .over(history_window)
        .alias("scored_date"),
    )
    return visits.join(history, PATIENT_DAY_KEY).selectExpr(
        "visit_id",
        "admit_ts",
        "int(score IS NULL) AS unscored",
        "string(location_id) AS clinic",
        "provider_name",
        "care_level_code",
        f"""CASE
            WHEN visits IS NULL THEN 'first visit'
            WHEN scored_date IS NULL THEN 'never'
            WHEN datediff(admit_date, scored_date) <= {lookback_days} THEN 'in force'
            ELSE 'lapsed'
        END AS last_screen""",
        # Laplace-smoothed and centred, so that a patient with no history gets 0.
        "coalesce((visits - scores + 1) / (visits + 2) - 0.5, 0) AS unscored_share",
    )


def train(
    features: DataFrame,
    num_features: int = NUM_HASH_FEATURES,
    max_iterations: int = MAX_ITERATIONS,
) -> PipelineModel:
    """Train on features hashed into ``num_features`` buckets, which fixes the model size.

    Providers whose hashes collide share a coefficient, including unseen ones, so allow several buckets per provider.
    """
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=num_features
    )
    examples = features.selectExpr(*FEATURES, "unscored", "1L AS weight")
    return fit_logistic(examples, hasher, "unscored", L2_PENALTY, max_iterations)


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    return with_probability(model, features).select(
        "visit_id", "unscored", "probability"
    )
