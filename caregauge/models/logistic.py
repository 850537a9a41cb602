"""Logistic regression helpers shared by the two risk models."""

import logging

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.sources.storage import scratch_folder

MAX_ITERATIONS = 100

log = logging.getLogger(__name__)


def fit_logistic(
    examples: DataFrame,
    encoder: Transformer,
    label_col: str,
    l2_penalty: float,
    max_iterations: int = MAX_ITERATIONS,
) -> PipelineModel:
    """Fit a logistic regression to ``examples``, whose ``weight`` column is the number of observations per row.

    ``l2_penalty`` is the precision of a Gaussian prior on each coefficient: it regularizes rare
    features and has less effect as the data grows. One all-zero example per class is added so
    that a model can be fitted even on empty input. Logs a warning if the fit has not converged
    after ``max_iterations``.
    """
    dummy_df = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        f"int(id) AS {label_col}", "1L AS weight"
    )
    train_df = examples.unionByName(dummy_df, allowMissingColumns=True).fillna(0)
    total_weight = train_df.agg(F.sum("weight")).first()[0]
    regression = LogisticRegression(
        labelCol=label_col,
        weightCol="weight",
        regParam=l2_penalty / total_weight,
        standardization=False,
        tol=1e-4,
    )
    model = Pipeline(stages=[encoder, regression.setMaxIter(max_iterations)]).fit(
        train_df
    )
    if model.stages[-1].summary.totalIterations >= max_iterations:
        log.warning(
            "the model of %s has not converged after %d iterations",
            label_col,
            max_iterations,
        )
    # Save and reload to drop the summary: it holds the session, which isn't serializable once it has observed metrics.
    model_path = f"{scratch_folder(examples.sparkSession, 'model')}/regression"
    model.stages[-1].save(model_path)
    return PipelineModel([encoder, LogisticRegressionModel.load(model_path)])


def with_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` of the positive class to ``df``."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )
