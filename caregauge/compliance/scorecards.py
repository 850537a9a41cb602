"""Screening rates by clinic, provider, service and time, computed from the output of ``visit_compliance``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregauge.functions.dates import month_start
from caregauge.period import Period
from caregauge.sources.storage import materialize

REPORTED_VISIT_COLUMNS = (
    "mrn",
    "visit_number",
    "admit_ts",
    "current_location",
    "provider_name",
    "service",
    "specialty",
)


def visit_compliance(verdicts: DataFrame, *extra_group_columns: str) -> DataFrame:
    """Aggregate ``compute_cohort_verdicts`` output per visit and clinic, adding the basis for its screening status."""
    visits = verdicts.groupBy(*extra_group_columns, *REPORTED_VISIT_COLUMNS).agg(
        F.expr("try_multiply(count(*), max(report_rows)) AS report_rows"),
        *(
            F.max(name).alias(name)
            for name in ("scored", "declined", "attested", "screened", "completed")
        ),
    )
    basis_sql = """CASE 1
        WHEN scored THEN 'score' WHEN declined THEN 'declined' WHEN attested THEN 'attested'
        WHEN screened THEN 'lookback' ELSE 'missed'
    END"""
    return visits.withColumn("basis", F.expr(basis_sql))


def clinic_monthly_compliance(visits: DataFrame) -> DataFrame:
    """Count visits, patients and outcomes per clinic and month, with monthly and cumulative screened rates."""
    monthly = visits.groupBy(
        "current_location", month_start("admit_ts").alias("admit_month")
    ).agg(
        F.expr("count(*) AS visit_count"),
        F.expr("count(DISTINCT mrn) AS patients"),
        F.expr("sum(scored) AS scored_visits"),
        F.expr("sum(declined) AS declined_visits"),
        F.expr("sum(1 - screened) AS missed_visits"),
        F.expr("avg(screened) AS screened_rate"),
    )
    cumulative_window = Window.partitionBy("current_location").orderBy("admit_month")
    cumulative_screened = F.expr("sum(visit_count - missed_visits)").over(
        cumulative_window
    )
    return monthly.withColumn(
        "running_rate",
        cumulative_screened / F.sum("visit_count").over(cumulative_window),
    )


def provider_compliance_ranking(visits: DataFrame) -> DataFrame:
    """Rank providers within each clinic by missed screening rate; ties share a rank.

    The number of providers grows with visit volume but the number of clinics does not, so ranks are
    computed over each clinic's distinct rates to avoid sorting all its providers in a single task.
    """
    providers = visits.groupBy("current_location", "provider_name").agg(
        F.expr("count(*) AS visit_count"),
        F.expr("sum(1 - screened) AS missed_visits"),
        F.expr("sum(1 - screened) / count(*) AS missed_rate"),
    )
    providers = materialize(providers, "providers")
    rates = providers.groupBy(
        F.expr("current_location AS clinic"), F.expr("missed_rate AS rate")
    ).agg(
        F.expr("count(*) AS tied"),
        F.expr("sum(visit_count) AS seen"),
        F.expr("sum(missed_visits) AS missed"),
    )
    clinic_window = Window.partitionBy("clinic")
    ranks = rates.select(
        "clinic",
        "rate",
        (F.sum("missed").over(clinic_window) / F.sum("seen").over(clinic_window)).alias(
            "clinic_rate"
        ),
        (
            F.sum("tied").over(clinic_window.orderBy(F.desc("rate")))
            - F.col("tied")
            + 1
        ).alias("missed_rank"),
    )
    return providers.join(
        ranks, F.expr("current_location <=> clinic AND missed_rate = rate")
    ).drop("clinic", "rate")


def service_compliance_rollup(visits: DataFrame) -> DataFrame:
    """Roll up rates by clinic, service and specialty, with subtotals; ``depth`` is the number of grouping columns."""
    levels = ["current_location", "service", "specialty"]
    # Pre-aggregate to one row per group and patient so that neither patient count needs a distinct aggregation.
    patients = visits.groupingSets(
        [[*levels[:depth], "mrn"] for depth in range(4)], *levels, "mrn"
    ).agg(
        F.expr(f"{len(levels)} - bit_count(grouping_id()) AS depth"),
        F.expr("count(*) AS seen"),
        F.expr("sum(screened) AS screened"),
        F.expr("sum(completed) AS completed"),
    )
    return patients.groupBy("depth", *levels).agg(
        F.expr("sum(seen) AS visit_count"),
        F.expr("count(mrn) AS patients"),
        F.expr("count_if(mrn IS NOT NULL AND screened < seen) AS missed_patients"),
        F.expr("sum(screened) / sum(seen) AS screened_rate"),
        F.expr("sum(completed) / sum(seen) AS completed_rate"),
    )


def daily_screening_calendar(visits: DataFrame, period: Period) -> DataFrame:
    """Count visits and missed screens per clinic for every date in the period, with a rolling seven-day missed rate."""
    daily = visits.groupBy("current_location", F.expr("to_date(admit_ts) AS day")).agg(
        F.expr("struct(count(*) AS seen, sum(1 - screened) AS missed) AS counts")
    )
    # Each clinic's map has at most one entry per day in the period, regardless of visit volume.
    clinics = daily.groupBy("current_location").agg(
        F.expr("map_from_entries(collect_list((day, counts))) AS days")
    )
    date_spine = F.explode(
        F.sequence(F.lit(period.start).cast("date"), F.lit(period.end).cast("date"))
    )
    calendar = clinics.withColumn("calendar_date", date_spine).selectExpr(
        "calendar_date",
        "current_location",
        "coalesce(days[calendar_date].seen, 0) AS visit_count",
        "coalesce(days[calendar_date].missed, 0) AS missed_visits",
    )
    rolling_window = (
        Window.partitionBy("current_location")
        .orderBy("calendar_date")
        .rowsBetween(-6, 0)
    )
    missed_rate = F.try_divide(
        F.sum("missed_visits").over(rolling_window),
        F.sum("visit_count").over(rolling_window),
    )
    return calendar.withColumn("missed_rate_7d", missed_rate)


def completion_rule_comparison(visits: DataFrame) -> DataFrame:
    """Count the visits that satisfy the report's completion rule and each alternative rule, per clinic."""
    return visits.groupBy("current_location").agg(
        F.expr("count(*) AS visit_count"),
        F.expr("sum(scored) AS own_score"),
        F.expr("sum(completed) AS completed_live"),
        F.expr("sum(greatest(completed, attested, declined)) AS completed_broad"),
        F.expr("sum(screened) AS screened_visits"),
        F.expr("count_if(completed > scored) AS completed_unscored"),
        F.expr("count_if(scored > completed) AS scored_not_completed"),
    )
