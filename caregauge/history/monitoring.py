"""Statistical process control and case-mix adjustment for screening rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregauge.operators.joins import salted_join
from caregauge.sources.storage import materialize

# A rate more than this many standard deviations from its expected value is flagged as a signal.
CONTROL_LIMIT_SIGMAS = 3
# Control chart constant d2: the expected range of two standard normal samples, conventionally rounded.
MOVING_RANGE_D2 = 1.128


def screening_control_chart(summary: DataFrame) -> DataFrame:
    """Compute each clinic's weekly screening rate with Laney p' control limits.

    Binomial limits are so narrow for a large clinic that every week would be flagged. To correct
    for this overdispersion, they are scaled using the clinic's average week-to-week moving range.
    """
    weekly = summary.groupBy(
        "location_id", F.expr("trunc(to_date(admit_ts), 'week') AS week_start")
    ).agg(F.expr("count(*) AS visit_count"), F.expr("count(score) AS scored_visits"))
    clinic_window = Window.partitionBy("location_id")
    z_score = F.expr("coalesce(try_divide(scored_rate - centre, chance), 0)")
    moving_range = F.abs(
        z_score - F.lag(z_score).over(clinic_window.orderBy("week_start"))
    )
    return (
        weekly.withColumn("scored_rate", F.expr("scored_visits / visit_count"))
        .withColumn(
            "centre",
            F.sum("scored_visits").over(clinic_window)
            / F.sum("visit_count").over(clinic_window),
        )
        .withColumn("chance", F.expr("sqrt(centre * (1 - centre) / visit_count)"))
        .withColumn("moving_range", moving_range)
        .withColumn(
            "scale",
            F.coalesce(
                F.avg("moving_range").over(clinic_window) / MOVING_RANGE_D2, F.lit(1)
            ),
        )
        .selectExpr(
            "* EXCEPT (chance, moving_range, scale)",
            f"greatest(centre - {CONTROL_LIMIT_SIGMAS} * chance * scale, 0) AS lower_limit",
            f"least(centre + {CONTROL_LIMIT_SIGMAS} * chance * scale, 1) AS upper_limit",
        )
        .withColumn(
            "signal",
            F.expr("int(scored_rate > upper_limit) - int(scored_rate < lower_limit)"),
        )
    )


def provider_case_mix(summary: DataFrame) -> DataFrame:
    """Compare each provider's observed and expected scored visits, adjusting for clinic and care level.

    This avoids penalizing providers for visit types that nobody screens, such as blood draws.
    ``signal`` is 1 or -1 when the z-score is above or below the control limits.
    """
    stratum = F.expr("struct(location_id, care_level_code) AS kind")
    counts = summary.groupBy("provider_name", stratum).agg(
        F.expr("count(*) AS visits"), F.expr("count(score) AS scores")
    )
    counts = materialize(counts, "case-mix")
    baseline_rates = counts.groupBy("kind").agg(
        F.expr("sum(scores) / sum(visits) AS usual")
    )
    providers = (
        salted_join(
            counts, baseline_rates, ["kind"], "inner", spread_by=["provider_name"]
        )
        .groupBy("provider_name")
        .agg(
            F.expr("sum(visits) AS visit_count"),
            F.expr("sum(scores) AS scored_visits"),
            F.expr("sum(visits * usual) AS expected_visits"),
            F.expr("try_divide(sum(scores), sum(visits * usual)) AS scored_ratio"),
            F.expr(
                "try_divide(sum(scores - visits * usual), sqrt(sum(visits * usual * (1 - usual)))) AS z_score"
            ),
        )
    )
    return providers.withColumn(
        "signal",
        F.expr(f"if(abs(z_score) > {CONTROL_LIMIT_SIGMAS}, int(sign(z_score)), 0)"),
    )
