"""Problem patterns over all dates, computed directly from a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from caregauge.history.summary import problem_visits, build_summary_with_problems
from caregauge.problems import patterns
from caregauge.sources.tables import Site


def visit_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per eligible visit and reported problem."""
    return patterns.visit_problems(
        build_summary_with_problems(Site.from_folder(spark, folder))
    )


def problem_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lift and Jaccard index of each pair of co-occurring problems."""
    return patterns.problem_pairs(problem_visits(Site.from_folder(spark, folder)))


def problem_persistence(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each problem appears, persists or resolves between consecutive screens."""
    return patterns.problem_persistence(
        build_summary_with_problems(Site.from_folder(spark, folder))
    )


def top_problems_by_band(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """Return the most frequent problems per clinic and severity band."""
    return patterns.top_problems_by_band(
        build_summary_with_problems(Site.from_folder(spark, folder)), top
    )


def frequent_problem_sets(
    spark: SparkSession, folder: str, min_visits: int = 5, min_percent: int = 2
) -> DataFrame:
    """Find frequent itemsets, of any size, among the problems reported at the same visit."""
    return patterns.frequent_problem_sets(
        problem_visits(Site.from_folder(spark, folder)), min_visits, min_percent
    )
