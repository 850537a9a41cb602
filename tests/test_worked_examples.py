"""Tests against hand-computed results for a small site, independent of the SQL definitions."""

from datetime import date

import pytest

from caregauge.cli import discover_commands
from tests.records import Records, at
from tests.support import assert_same_rows, collect_rows

A, B = "Clinic A", "Clinic B"
# Query name -> (row filter, space-separated select expressions, expected rows).
EXPECTED = {
    "cohort_attrition": (
        "visit_count > 0",
        "reason visit_count",
        [("outside_period", 1), ("cancelled", 1), ("kept", 8)],
    ),
    "identifier_conflicts": (
        "true",
        "kind identifier partners visit_count",
        [("mrn", "M1", 2, 6), ("patient_id", "4", 2, 2)],
    ),
    "report_row_fanout": (
        "true",
        "visit_number report_rows comment_texts",
        [("F", 2, 2)],
    ),
    "visit_compliance": (
        "true",
        "visit_number basis completed",
        [
            *((number, "score", 1) for number in "AB"),
            *((number, "lookback", 1) for number in "CEG"),
            ("D", "attested", 1),
            ("F", "missed", 0),
            (None, "missed", 0),
        ],
    ),
    "clinic_monthly_compliance": (
        "missed_visits > 0",
        "current_location admit_month patients running_rate",
        [(A, date(2016, 1, 1), 1, 6 / 7), (B, date(2015, 3, 1), 0, 0.0)],
    ),
    "provider_compliance_ranking": (
        "true",
        "current_location provider_name visit_count missed_rank",
        [(A, None, 1, 1), (A, "Provider 1", 6, 2), (B, "Provider 1", 1, 1)],
    ),
    "service_compliance_rollup": (
        "depth < 2",
        "current_location visit_count patients missed_patients",
        [(None, 8, 2, 1), (A, 7, 2, 1), (B, 1, 0, 0)],
    ),
    "daily_screening_calendar": (
        "missed_rate_7d > 0",
        "current_location calendar_date",
        [(B, date(2015, 3, day)) for day in range(1, 8)],
    ),
    "completion_rule_comparison": (
        "true",
        "current_location own_score completed_live completed_unscored",
        [(A, 2, 6, 4), (B, 0, 0, 0)],
    ),
    "missed_screen_worklist": (
        "true",
        "list_position patient_name",
        [(1, "Patient 2"), (2, "Patient 3")],
    ),
    "audit_question_rows": (
        "checked = 0",
        "mrn visit_number",
        [("M2", "F"), (None, None)],
    ),
    "comment_review_queue": (
        "true",
        "visit_number comment_text copied",
        [("F", "", 0), ("F", "made up", 0)],
    ),
    "first_screen_by_time": (
        "true",
        "mrn earliest_score first_score differs",
        [("M1", "9", "3", 1)],
    ),
    "lookback_by_charting_time": (
        "true",
        "mrn lookback_count charted_count",
        [("M1", 4, 3)],
    ),
    "compliance_overstatement": (
        "true",
        "current_location screened_visits covered_visits",
        [(A, 6, 4), (B, 0, 1)],
    ),
    "visit_summary": (
        "score IS NOT NULL OR attested + declined > 0",
        "patient_id band attested declined",
        [(1, "9-10", 0, 0), (1, "0-4", 0, 0), (1, None, 1, 0), (3, None, 0, 1)],
    ),
    "visit_lookback": (
        "covered = 0",
        "patient_id month(admit_ts)",
        [(1, 8), (2, 1), (2, 1), (4, 1)],
    ),
    "attestation_check": (
        "true",
        "provider_name attested_visits unsupported_visits",
        [("Provider 1", 1, 1)],
    ),
    "lookback_sensitivity": (
        "location_id = 1",
        "lookback_days covered_visits",
        [(0, 2), (14, 2), (30, 2), (45, 3), (60, 4), (90, 4)],
    ),
    "patients_due": (
        "true",
        "patient_id days_overdue visits_since",
        [(1, 266, 3), (3, None, 1), (4, None, 1)],
    ),
    "score_trajectory": (
        "true",
        "patient_id screens largest_step slope_per_30_days",
        [(1, 2, -6, -4.0)],
    ),
    "band_transitions": (
        "true",
        "from_band to_band transitions mean_days",
        [("9-10", "0-4", 1, 45.0)],
    ),
    "high_score_followup": (
        "true",
        "followup_visits next_score days_to_next outcome",
        [(1, 3, 45, "rescreened")],
    ),
    "patient_identity_clusters": (
        "true",
        "patient_id person_id person_mrns",
        [(1, 1, 2), (2, 2, 1), (3, 3, 0), (4, 1, 2)],
    ),
    "merged_patient_lookback": (
        "newly_covered = 1",
        "patient_id person_id own_scores person_scores",
        [(4, 1, 0, 1)],
    ),
    "severity_distribution": (
        "true",
        "first_clinic patients patients_0_4 median_score",
        [(A, 1, 1, 3.0)],
    ),
    "problem_prevalence": (
        "ticked > 0",
        "clinic label answered ticked",
        [(A, "pain", 2, 2), (A, "sleep", 2, 1)],
    ),
    "same_chart_scores": (
        "true",
        "patient_id admit_date other_documents own_documents",
        [(4, date(2015, 1, 20), 1, 0)],
    ),
    "malformed_answers": (
        "true",
        "value fault",
        [("7/10", "not_a_number"), ("", "blank"), ("11", "out_of_range")] * 2,
    ),
    "answer_label_inventory": (
        "true",
        "label value_rows spellings patients listed",
        [("pain", 4, 2, 2, 1), ("sleep", 1, 1, 1, 1), ("other", 2, 1, 1, 0)],
    ),
    "document_match_losses": (
        "name_match = 0",
        "item chart_match entries",
        [("score", 0, 1), ("physical", 0, 1)],
    ),
    "duplicate_documents": (
        "true",
        "patient_id answers document_id>original_id",
        [(4, 5, True)],
    ),
    "broken_links": (
        "null_rows + orphan_rows > 0",
        "child_column null_rows orphan_rows",
        [("service_id", 0, 1), ("observation_id", 10, 0)],
    ),
    "source_validation": (
        "table_name IN ('visits', 'text_observations') AND null_rows + blank_rows > 0",
        "column_name null_rows blank_rows",
        [
            ("mrn", 1, 0),
            ("visit_number", 1, 0),
            ("provider_name", 1, 0),
            ("value_text", 0, 1),
        ],
    ),
    "visit_problems": ("true", "label score", [("pain", 9), ("sleep", 9), ("pain", 3)]),
    "problem_pairs": (
        "true",
        "label_a label_b lift jaccard",
        [("pain", "sleep", 1.0, 0.5)],
    ),
    "problem_persistence": (
        "true",
        "label persisted resolved appeared",
        [("pain", 1, 0, 0), ("sleep", 0, 1, 0)],
    ),
    "top_problems_by_band": (
        "true",
        "band label_rank label",
        [("9-10", 1, "pain"), ("9-10", 2, "sleep"), ("0-4", 1, "pain")],
    ),
}


@pytest.fixture(scope="module")
def site(tmp_path_factory) -> str:
    records = Records()
    records.document(
        records.visit(1, "2015-01-10 09:00", visit_number="B"),
        score="9",
        physical=["pain", "sleep"],
    )
    # Admitted 45 days later and charted after midnight, on the following day.
    records.document(
        records.visit(1, "2015-02-24 23:30", visit_number="A"),
        score="3",
        physical="pain",
        comment="made up",
    )
    # Lookback boundary: the last minute covered by this score and the first minute not covered.
    records.visit(1, "2015-04-10 23:59", visit_number="C")
    records.document(
        records.visit(1, "2015-04-11 00:00", visit_number="D"), attested="Yes"
    )
    records.visit(1, "2015-08-01 09:00", visit_number="E")
    # Period boundary: exactly at the period end (midnight) and one second after it.
    records.document(
        records.visit(2, "2016-01-01 00:00", visit_number="F", provider_name=None),
        comment=["made up", ""],
    )
    records.visit(2, "2016-01-01 00:00:01")
    records.document(
        records.visit(
            3, "2015-03-01 09:00", visit_number=None, mrn=None, location_id=2
        ),
        declined="Yes",
    )
    records.visit(4, "2015-01-20 09:00", visit_number="G", mrn="M1")
    # Malformed answers, saved twice with the same midnight timestamp on a cancelled visit.
    cancelled_visit = records.visit(4, visit_status="can ", service_id=99)
    malformed_document = dict(
        score=["7/10", "", "11"],
        physical=["PAIN ", "other"],
        created_ts=at("2015-01-21"),
    )
    records.document(cancelled_visit, **malformed_document)
    records.document(
        cancelled_visit, **malformed_document, document_name="Nursing Note", chart_id=1
    )
    return records.write(tmp_path_factory.mktemp("worked"))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, site, name):
    condition, columns, expected = EXPECTED[name]
    assert_same_rows(
        collect_rows(
            discover_commands()[name](spark, site)
            .filter(condition)
            .selectExpr(*columns.split())
        ),
        expected,
    )
