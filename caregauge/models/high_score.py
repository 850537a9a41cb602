"""Predict whether stress is above the lowest band using only the checked problems."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.models.logistic import fit_logistic, with_probability
from caregauge.questionnaire import MODERATE, PROBLEMS
from caregauge.sources.storage import materialize

# The count captures the effect shared by all problems, so each problem's coefficient only models its
# deviation from the others and can be regularized towards 0.
_FEATURES = {
    "problem_count": "bit_count(problems)",
    **{problem.column: f"getbit(problems, {problem.position})" for problem in PROBLEMS},
}
L2_PENALTY = 20.0


def _with_features(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in _FEATURES.items()))


def answered_visits(summary: DataFrame) -> DataFrame:
    """Filter ``build_summary_with_problems`` to visits with a score or a problem. ``high`` is null if unscored."""
    answered = summary.filter("score IS NOT NULL OR problems <> 0")
    return answered.selectExpr(
        "visit_id", "admit_ts", "problems", f"int(score >= {MODERATE.low}) AS high"
    )


def train(visits: DataFrame) -> PipelineModel:
    """Train on the scored ``answered_visits``, aggregating identical examples into one weighted row."""
    examples = (
        visits.filter("high IS NOT NULL")
        .groupBy("problems", "high")
        .agg(F.expr("count(*) AS weight"))
    )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    return fit_logistic(
        _with_features(materialize(examples, "cases")), assembler, "high", L2_PENALTY
    )


def predict(model: PipelineModel, visits: DataFrame) -> DataFrame:
    return with_probability(model, _with_features(visits)).select(
        "visit_id", "problem_count", "high", "probability"
    )
