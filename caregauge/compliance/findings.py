"""Screening results aggregated by clinic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.functions.problem_sets import map_problems, problem_field
from caregauge.functions.scores import is_on_scale
from caregauge.questionnaire import BANDS


def severity_distribution(score_bands: DataFrame) -> DataFrame:
    """Count patients by the severity band of their first score, grouped by the clinic that recorded it."""
    valid_score = F.when(is_on_scale(F.col("score_number")), F.col("score_number"))
    return (
        score_bands.filter("first_score IS NOT NULL")
        .groupBy("first_clinic")
        .agg(
            F.expr("count(*) AS patients"),
            *(
                F.expr(f"count_if({band.column()} = 1) AS {band.column('patients')}")
                for band in BANDS
            ),
            F.count_if(valid_score.isNull()).alias("unbanded"),
            F.avg(valid_score).alias("mean_score"),
            # An exact median is cheap here: the aggregation buffer holds one count per value on the scale.
            F.median(valid_score).alias("median_score"),
        )
    )


def problem_prevalence(checklist_bitmasks: DataFrame) -> DataFrame:
    """Compute the fraction of answered checklists in which each problem is selected, per clinic."""
    return (
        checklist_bitmasks.groupBy("clinic", "item")
        .agg(
            F.expr("count(*) AS answered"), map_problems("sum({ticked})").alias("ticks")
        )
        .selectExpr(
            "clinic", "item", "answered", "posexplode(ticks) AS (position, ticked)"
        )
        .filter(problem_field("item", "position") == F.col("item"))
        .withColumn("label", problem_field("label", "position"))
        .selectExpr(
            "clinic",
            "item",
            "label",
            "answered",
            "ticked",
            "ticked / answered AS prevalence",
        )
    )
