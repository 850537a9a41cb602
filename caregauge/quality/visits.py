"""Data quality checks for visits: cohort attrition, identifier conflicts and report row fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.audit.base import AuditBase
from caregauge.audit.screening import (
    VISIT_NUMBER_KEY,
    SCREENED_VISIT_COLUMNS,
    get_distinct_answers,
)
from caregauge.audit.verdicts import SCREENING_ROW_COUNT_SQL, VISIT, choices_of
from caregauge.functions.text import text_equals
from caregauge.period import Period
from caregauge.questionnaire import COMMENT, DECLINED, SCORE
from caregauge.sources.tables import Site


def cohort_attrition(site: Site, period: Period) -> DataFrame:
    """Count each visit once, under the first cohort rule that it fails."""
    lookup_keys = {
        "audited_clinics": "location_id",
        "locations": "location_id",
        "location_labels": "location_id",
        "services": "service_id",
    }
    site.open("visits", *lookup_keys)
    visits = site["visits"]
    for table, key in lookup_keys.items():
        visits = visits.join(
            site.lookup(table).selectExpr(key, f"true AS in_{table}"), key, "left"
        )

    reasons = {
        "no_admit_time": F.expr("admit_ts IS NULL"),
        "outside_period": ~F.expr(period.holds("admit_ts")),
        "other_clinic": F.expr("in_audited_clinics IS NULL"),
        "not_outpatient": F.expr("type_code IS NULL")
        | ~text_equals("type_code", site.policy.visit_type),
        "cancelled": text_equals("visit_status", site.policy.cancelled_status),
        "no_status": F.expr("visit_status IS NULL"),
        "no_location": F.expr("in_locations IS NULL"),
        "no_label": F.expr("in_location_labels IS NULL"),
        "no_service": F.expr("in_services IS NULL"),
        "kept": F.lit(True),
    }
    first_failed_step = F.coalesce(
        *(F.when(condition, step) for step, condition in enumerate(reasons.values(), 1))
    )
    steps_sql = ", ".join(f"""struct(
            {step} AS step, '{reason}' AS reason,
            count_if(failed = {step}) AS visit_count, count_if(failed > {step}) AS remaining
        )""" for step, reason in enumerate(reasons, 1))
    classified_visits = visits.select(
        "visit_id", first_failed_step.alias("failed")
    ).distinct()
    return classified_visits.selectExpr(f"array({steps_sql}) AS steps").selectExpr(
        "inline(steps)"
    )


def identifier_conflicts(visits: DataFrame) -> DataFrame:
    """Return MRNs with multiple patient ids, patient ids with multiple MRNs, and visit numbers with multiple visits."""
    distinct_visits = visits.select(
        "visit_id", "patient_id", "mrn", "visit_number", "admit_ts"
    ).distinct()
    identifier_pairs = distinct_visits.selectExpr(
        "admit_ts",
        """stack(
            3,
            'mrn', mrn, string(patient_id),
            'patient_id', string(patient_id), mrn,
            'visit_number', visit_number, NULL
        ) AS (kind, identifier, partner)""",
    )
    # For a visit number, `partners` counts visits. They are already deduplicated, so count(*) is enough.
    identifier_stats = (
        identifier_pairs.filter("identifier IS NOT NULL")
        .groupBy("kind", "identifier")
        .agg(
            F.expr(
                "if(kind = 'visit_number', count(*), count(DISTINCT partner)) AS partners"
            ),
            F.expr("count(*) AS visit_count"),
            F.expr("min(admit_ts) AS first_admit_ts"),
            F.expr("max(admit_ts) AS last_admit_ts"),
        )
    )
    return identifier_stats.filter("partners > 1")


def report_row_fanout(base: AuditBase) -> DataFrame:
    """Return visit numbers that fan out to multiple report rows, with the contributing factors.

    Row counts are computed by multiplying the factors, so this works even when the fan-out is
    too large for the report to be built. ``report_rows`` is null on bigint overflow.
    """
    numbered_visits = base.cohort.filter("visit_number IS NOT NULL")
    counts = numbered_visits.groupBy(*VISIT_NUMBER_KEY).agg(
        F.expr("count(*) AS cohort_rows"),
        F.expr("count(DISTINCT visit_id) AS visit_count"),
    )
    visits = (
        numbered_visits.select(*SCREENED_VISIT_COLUMNS)
        .distinct()
        .selectExpr(*VISIT_NUMBER_KEY, f"'{VISIT}' AS item")
    )
    factors = visits.union(
        get_distinct_answers(base.cohort_answers()).select(*VISIT_NUMBER_KEY, "item")
    ).groupBy(*VISIT_NUMBER_KEY)
    factor_columns = {
        "scores": SCORE,
        "declined_values": DECLINED,
        "comment_texts": COMMENT,
    }
    factors = factors.agg(
        F.expr(f"{SCREENING_ROW_COUNT_SQL} AS rows"),
        *(
            F.expr(f"{choices_of(item)} AS {name}")
            for name, item in factor_columns.items()
        ),
    )
    return (
        counts.join(factors, VISIT_NUMBER_KEY)
        .withColumn("report_rows", F.try_multiply("cohort_rows", "rows"))
        .filter("report_rows IS DISTINCT FROM 1")
        .select(
            "visit_number", "report_rows", "cohort_rows", "visit_count", *factor_columns
        )
    )
