"""Entry points that train and apply models on a folder of source tables."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from caregauge.audit.base import AuditBase
from caregauge.audit.extracts import screening_comments
from caregauge.history.summary import (
    problem_visits,
    build_summary_with_problems,
    visit_summary,
)
from caregauge.models import high_score, profiles, suggestions, topics, unscored
from caregauge.models.logistic import MAX_ITERATIONS
from caregauge.period import DEFAULT_PERIOD, Period
from caregauge.questionnaire import CHECKLISTS, COMMENT
from caregauge.sources.storage import materialize, output_folder
from caregauge.sources.tables import Site

DEFAULT_CUTOFF = date(2015, 10, 1)


def _split_by_cutoff(visits: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    before_cutoff = f"admit_ts < TIMESTAMP_NTZ '{cutoff}'"
    return visits.filter(before_cutoff), visits.filter(f"NOT {before_cutoff}")


def unscored_visit_model(
    spark: SparkSession,
    folder: str,
    cutoff: date = DEFAULT_CUTOFF,
    output: str | None = None,
    reuse_model: bool = False,
    feature_slots: int = unscored.NUM_HASH_FEATURES,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict the probability that each visit from the cutoff on ends unscored, using a saved model of earlier ones."""
    site = Site.from_folder(spark, folder)
    summary = materialize(
        visit_summary(site).drop("band", "attested", "declined"), "summary"
    )
    features = materialize(
        unscored.admission_features(summary, site.policy.lookback_days), "features"
    )
    train_df, test_df = _split_by_cutoff(features, cutoff)
    model_path = output_folder(spark, output, "unscored_visit_model")
    if reuse_model:
        model = PipelineModel.load(model_path)
    else:
        model = unscored.train(train_df, feature_slots, max_iterations)
        model.write().overwrite().save(model_path)
    return unscored.predict(model, test_df)


def high_score_model(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Use checked problems to predict the probability that stress is 5 or more at each visit from the cutoff on."""
    visits = high_score.answered_visits(
        build_summary_with_problems(Site.from_folder(spark, folder))
    )
    train_df, test_df = _split_by_cutoff(materialize(visits, "answered-visits"), cutoff)
    return high_score.predict(high_score.train(train_df), test_df)


def problem_profile_clusters(
    spark: SparkSession, folder: str, clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster patients into profiles by the problems they report."""
    return profiles.problem_profile_clusters(
        problem_visits(Site.from_folder(spark, folder)), clusters, seed
    )


def comment_topics(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD, themes: int = 16
) -> DataFrame:
    """Extract topics from the screening comments and compute each topic's share per clinic."""
    base = AuditBase.of(Site.from_folder(spark, folder), period, items=[COMMENT])
    return topics.comment_topics(screening_comments(base.cohort_answers()), themes)


def comment_problem_suggestions(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Suggest checklist problems for visits that have a comment but no checked problem."""
    base = AuditBase.of(
        Site.from_folder(spark, folder), period, items=[*CHECKLISTS, COMMENT]
    ).materialized()
    visits = materialize(suggestions.commented_visits(base), "commented-visits")
    return suggestions.suggest_problems(
        visits.filter("problems = 0"), suggestions.word_rules(visits)
    )
