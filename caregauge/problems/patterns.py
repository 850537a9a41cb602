"""Problem frequency, co-occurrence and persistence across screens, computed from one bitmask per visit."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregauge.functions.problem_sets import (
    map_problems,
    bitmask_positions,
    problem_field,
)
from caregauge.history.progress import with_previous_screen
from caregauge.operators.itemsets import frequent_itemsets
from caregauge.questionnaire import PROBLEMS
from caregauge.sources.storage import materialize


def _explode_problems(df: DataFrame, bitmask_expr: str = "problems") -> DataFrame:
    """Explode a bitmask into one row per problem, with its ``position`` and ``label``."""
    exploded = df.withColumn("position", F.explode(bitmask_positions(bitmask_expr)))
    return exploded.withColumn("label", problem_field("label", "position"))


def visit_problems(summary: DataFrame) -> DataFrame:
    """Return one row per visit and reported problem from the output of ``build_summary_with_problems``."""
    category = problem_field("category", "position").alias("category")
    return _explode_problems(summary).select(
        "visit_id", "label", category, "patient_id", "location_id", "admit_ts", "score"
    )


def problem_pairs(visits: DataFrame) -> DataFrame:
    """Compute the lift and Jaccard index of each pair of problems that co-occur in ``problem_visits``.

    Visits are pre-aggregated by bitmask. Each problem's row of the co-occurrence matrix is then summed
    directly, which avoids exploding visits into pairs.
    """
    bitmask_counts = visits.groupBy("problems").count()
    matrix = (
        _explode_problems(bitmask_counts)
        .groupBy("position", "label")
        .agg(
            F.expr("sum(count) AS visits_a"),
            map_problems("sum(count * {ticked})").alias("shared"),
            # Each visit has exactly one highest set bit, so these counts sum to the total number of visits.
            F.expr("sum(if(shiftright(problems, position) = 1, count, 0)) AS last_in"),
        )
    )
    # The matrix has only one row per problem, so these unpartitioned windows are cheap.
    cells = matrix.selectExpr(
        "label AS label_a",
        "visits_a",
        "shared",
        "sum(last_in) OVER () AS base",
        "map_from_entries(collect_list((position, visits_a)) OVER ()) AS singles",
    ).selectExpr("* EXCEPT (shared)", "posexplode(shared) AS (other, visits_both)")
    return (
        cells.withColumns(
            {
                "label_b": problem_field("label", "other"),
                "visits_b": F.expr("singles[other]"),
            }
        )
        .filter("visits_both > 0 AND label_a < label_b")
        .selectExpr(
            "label_a",
            "label_b",
            "visits_a",
            "visits_b",
            "visits_both",
            "double(visits_both) * base / (double(visits_a) * visits_b) AS lift",
            "visits_both / (visits_a + visits_b - visits_both) AS jaccard",
        )
    )


def problem_persistence(summary: DataFrame) -> DataFrame:
    """Count how often each problem persists, resolves or appears between a patient's consecutive screens."""
    screen_pairs = with_previous_screen(summary, "problems").filter(
        "previous IS NOT NULL"
    )
    transitions = _explode_problems(
        screen_pairs, "problems | previous.problems"
    ).selectExpr(
        "label",
        "getbit(previous.problems, position) AS before",
        "getbit(problems, position) AS after",
    )
    return transitions.groupBy("label").agg(
        F.expr("count_if(before = after) AS persisted"),
        F.expr("count_if(before > after) AS resolved"),
        F.expr("count_if(before < after) AS appeared"),
        F.expr("try_divide(count_if(before = after), sum(before)) AS persistence_rate"),
    )


def top_problems_by_band(summary: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` problems by visit count for each clinic and severity band."""
    counts = (
        summary.filter("score IS NOT NULL")
        .groupBy("location_id", "band")
        .agg(
            F.expr("count(*) AS band_visits"),
            map_problems("sum({ticked})").alias("ticks"),
        )
        .selectExpr(
            "location_id",
            "band",
            "band_visits",
            "posexplode(ticks) AS (position, visit_count)",
        )
        .withColumn("label", problem_field("label", "position"))
        .filter("visit_count > 0")
    )
    rank = F.row_number().over(
        Window.partitionBy("location_id", "band").orderBy(
            F.desc("visit_count"), "label"
        )
    )
    ranked = counts.select(
        "location_id",
        "band",
        rank.alias("label_rank"),
        "label",
        "visit_count",
        "band_visits",
    )
    return ranked.filter(f"label_rank <= {top_n}").withColumn(
        "visit_share", F.expr("visit_count / band_visits")
    )


def frequent_problem_sets(
    visits: DataFrame, min_visits: int, min_percent: int
) -> DataFrame:
    """Find the problem sets whose support in ``problem_visits`` meets both ``min_visits`` and ``min_percent``."""
    bitmask_counts = materialize(visits.groupBy("problems").count(), "problem-sets")
    total_visits = bitmask_counts.agg(F.sum("count")).first()[0] or 0
    min_support_count = max(
        min_visits, math.ceil(Fraction(total_visits * min_percent, 100))
    )
    labels = F.sort_array(
        F.transform(
            bitmask_positions("itemset"),
            lambda position: problem_field("label", position),
        )
    )
    return frequent_itemsets(bitmask_counts, len(PROBLEMS), min_support_count).select(
        F.array_join(labels, "|").alias("label_set"),
        F.expr("bit_count(itemset) AS set_size"),
        F.expr("baskets AS visit_count"),
        F.expr(f"baskets / {total_visits} AS support"),
    )
