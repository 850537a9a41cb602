"""The audit report: every cohort row with its screening results, compliance flags and severity bands."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.audit.base import AuditBase
from caregauge.audit.cohort import clinic_label
from caregauge.audit.layout import REPORT_COLUMNS
from caregauge.audit.patients import build_patient_history
from caregauge.audit.screening import (
    VISIT_NUMBER_KEY,
    SCREENED_VISIT_COLUMNS,
    assemble_screening,
    find_skewed_visit_numbers,
    filter_numbered_visits,
)
from caregauge.functions.scores import band_flags
from caregauge.functions.text import as_number
from caregauge.operators.joins import left_join_salting_nulls
from caregauge.operators.products import LargeProducts
from caregauge.policy import Policy
from caregauge.sources.storage import materialize


def _join_cohort_findings(
    cohort: DataFrame, findings: DataFrame, skewed_keys: LargeProducts | None
) -> DataFrame:
    if skewed_keys is None:
        return left_join_salting_nulls(
            cohort, findings, VISIT_NUMBER_KEY, spread_by=["visit_id"]
        )
    findings = materialize(findings, "screening")
    non_skewed = _join_cohort_findings(
        skewed_keys.others(cohort), skewed_keys.others(findings), None
    )
    return non_skewed.unionByName(skewed_keys.multiply(findings, cohort))


def assemble_report(
    cohort: DataFrame,
    screening: DataFrame,
    policy: Policy,
    skewed_keys: LargeProducts | None,
) -> DataFrame:
    """Join cohort and screening rows on visit number, and add the derived report columns.

    A visit without a visit number matches nothing and is reported as missed. ``completed`` and the
    severity bands describe the patient's first screen, not the row's own score.
    """
    findings = filter_numbered_visits(screening).drop(
        *(name for name in SCREENED_VISIT_COLUMNS if name not in VISIT_NUMBER_KEY)
    )
    joined = _join_cohort_findings(cohort, findings, skewed_keys)
    location = clinic_label("clinic", "specialty", policy)
    derived_cols = {
        "current_location": location,
        "first_screen_location": F.coalesce(
            clinic_label("first_clinic", "first_specialty", policy), location
        ),
        "missed": F.expr("1 - coalesce(screened, 0)"),
        "screened": F.expr("coalesce(screened, 0)"),
        "multiple_screens": F.expr(
            "if(period_count > 1 AND first_score IS NOT NULL, 1, NULL)"
        ),
        "completed": F.expr("int(first_score IS NOT NULL)"),
        **band_flags("first_number"),
    }
    return joined.withColumn("first_number", as_number("first_score")).withColumns(
        derived_cols
    )


def audit_report(base: AuditBase, history: DataFrame | None = None) -> DataFrame:
    """Build the audit report. ``base`` is read several times, so it should be materialized.

    If ``base`` contains only some of its patients' visits, pass ``history`` from ``build_patient_history`` over all of them.
    """
    base = base.joined()
    answers = base.cohort_answers()
    skewed_keys = find_skewed_visit_numbers(base.cohort, answers)
    screening = assemble_screening(
        base.cohort,
        answers,
        build_patient_history(base) if history is None else history,
        skewed_keys,
    )
    return assemble_report(base.cohort, screening, base.policy, skewed_keys).select(
        *REPORT_COLUMNS, "visit_id", "period"
    )
