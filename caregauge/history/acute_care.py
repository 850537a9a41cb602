"""Emergency and inpatient admission rates by distress severity."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregauge.functions.text import text_equals
from caregauge.policy import Policy
from caregauge.questionnaire import BANDS

ACUTE_TYPES = ("Emergency", "Inpatient")
UNSCORED = "unscored"
_ADMIT_DAY_SQL = "unix_date(to_date(admit_ts))"


def _aggregate_patient_days(
    summary: DataFrame, visits: DataFrame, policy: Policy
) -> DataFrame:
    """Aggregate visits to one row per patient and ``day``, with the latest clinic and band and an ``acute`` flag."""
    is_acute = reduce(or_, (text_equals("type_code", code) for code in ACUTE_TYPES))
    acute_visits = visits.filter(
        is_acute & ~text_equals("visit_status", policy.cancelled_status)
    )
    acute_visits = acute_visits.selectExpr(
        "patient_id", "admit_ts", "true AS acute"
    ).dropna()
    clinic_visits = summary.selectExpr(
        "patient_id", "admit_ts", "visit_id", "location_id", "band", "false AS acute"
    )
    latest_aggs = (
        F.expr(
            f"max_by({name}, (admit_ts, visit_id)) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        )
        for name in ("location_id", "band")
    )
    events = clinic_visits.unionByName(acute_visits, allowMissingColumns=True)
    return events.groupBy("patient_id", F.expr(f"{_ADMIT_DAY_SQL} AS day")).agg(
        *latest_aggs, F.expr("any(acute) AS acute")
    )


def compute_acute_care_rates(
    summary: DataFrame, visits: DataFrame, policy: Policy
) -> DataFrame:
    """Compute days with an acute admission per 1,000 patient-days of follow-up, by clinic and severity band.

    Follow-up lasts for the lookback period after each visit in ``summary``, censored at the last date in ``visits``.
    Each day is attributed to the clinic of the latest prior visit and the band of the latest unexpired score.
    ``rate_ratio`` is relative to the clinic's lowest band. It is unadjusted and shows association only.

    Patient-days are computed by subtracting consecutive event dates, which avoids exploding to one row per day.
    """
    patient_window = Window.partitionBy("patient_id").orderBy("day")

    def get_expiry_day(column: str) -> Column:
        return (
            F.max(F.when(F.isnotnull(column), F.col("day"))).over(patient_window)
            + policy.lookback_days
        )

    intervals = _aggregate_patient_days(summary, visits, policy).select(
        "patient_id",
        "day",
        *(
            F.last(name, ignorenulls=True).over(patient_window).alias(name)
            for name in ("location_id", "band")
        ),
        get_expiry_day("location_id").alias("followed_until"),
        get_expiry_day("band").alias("scored_until"),
        F.lead("day").over(patient_window).alias("next_day"),
        F.lead(F.expr("if(acute, day, NULL)")).over(patient_window).alias("acute_day"),
    )
    last_day = visits.selectExpr(f"max({_ADMIT_DAY_SQL})").scalar()
    intervals = (
        intervals.filter("followed_until IS NOT NULL")
        .withColumn("last", F.least("followed_until", "next_day", last_day))
        .withColumn("lapse", F.expr("least(greatest(scored_until, day), last)"))
        .selectExpr(
            *("patient_id", "location_id", "acute_day"),
            f"stack(2, band, day, lapse, '{UNSCORED}', lapse, last) AS (band, after, through)",
        )
    )
    rates = (
        intervals.filter("after < through")
        .groupBy("location_id", "band")
        .agg(
            F.expr("count(DISTINCT patient_id) AS patients"),
            F.expr("sum(through - after) AS patient_days"),
            F.expr("count_if(acute_day = through) AS acute_days"),
        )
    )
    baseline_rate_sql = f"max(if(band = '{BANDS[0].name}', acute_rate, NULL)) OVER (PARTITION BY location_id)"
    rates = rates.withColumn("acute_rate", F.expr("1000 * acute_days / patient_days"))
    return rates.withColumn(
        "rate_ratio", F.expr(f"try_divide(acute_rate, {baseline_rate_sql})")
    )
