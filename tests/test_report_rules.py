"""Test the report rules against hand-computed cases. Each case has its own patients, and all share one audit run."""

from collections import defaultdict
from datetime import date
from itertools import count

import pytest

from caregauge import Site
from caregauge.plans.publish import run_audit
from caregauge.sources.editions import current_snapshot
from tests.records import Records, at

BANDS = ("Stresslvl 0-4", "Stresslvl 5-8", "Stresslvl 9-10")
COMMENT_FLAGS = ("DistressScreeningCommented", "DistressCommentW/OProblem")
OUTCOME_COLUMNS = ("StressLvlCNT", "ScreenMissed", "StressScreenCompleted")
LATER = "2015-03-20 09:00"
SPECIALTIES = [
    "Medical Oncology",
    "Neurology Oncology",
    "Otolaryngology",
    "General Surgery",
    "Pediatrics",
    "Transplant",
]
BAND_FLAGS_BY_SCORE = {
    "0": (1, 0, 0),
    "4": (1, 0, 0),
    "5": (0, 1, 0),
    "8": (0, 1, 0),
    "9": (0, 0, 1),
    "10": (0, 0, 1),
    "11": (0, 0, 0),
    "": (1, 0, 0),
    "7/10": (None, None, None),
}


def build_march_cases() -> Records:
    records = Records()
    patient_ids = defaultdict(count(1).__next__)
    add_document = records.document

    def add_visit(case_name: str, *admit_ts: str, **columns) -> dict:
        return records.visit(
            patient_ids[case_name], *admit_ts, patient_name=case_name, **columns
        )

    add_visit("no answers")
    add_document(add_visit("one score"), score="5")
    for admit_ts in (
        "2015-02-28 23:59:59",
        "2015-03-01",
        "2015-04-01",
        "2015-04-01 00:00:00.000001",
    ):
        add_visit("period ends", admit_ts)
    for overrides in (
        {"visit_status": "CAN"},
        {"visit_status": None},
        {"type_code": "Inpatient"},
        {"service_id": 99},
    ):
        add_visit("dropped", **overrides)
    for location_id in (7, 8):
        add_visit("dropped", location_id=location_id)
    for service_id in range(9):
        add_visit(f"service {service_id}", service_id=service_id)
    add_document(add_visit("label twice", location_id=5), score="5")

    add_document(
        add_visit("other name"),
        document_name="Nursing Note",
        score="5",
        physical="pain",
        comment="tired",
    )
    add_document(add_visit("other chart"), chart_id=-1, score="5", physical="pain")
    archived_visit = add_visit("archive 99", arc_type=99)
    add_document(archived_visit, physical="pain")
    add_document(archived_visit, arc_type=99, physical="sleep")
    two_document_visit = add_visit("two documents")
    add_document(two_document_visit, score="5")
    add_document(two_document_visit, score="5", created_ts=at("2015-03-10 12:00"))
    add_document(add_visit("twice on one document"), score=["5", "5"])

    add_document(add_visit("text order", visit_number="W9"), score="2")
    add_document(add_visit("text order", LATER, visit_number="W10"), score="9")
    add_document(add_visit("null score"), score=[None])
    for case_name, earlier_ts in (
        ("window opens", "2015-01-24"),
        ("before the window", "2015-01-23 23:59:59"),
    ):
        add_visit(case_name)
        add_document(add_visit(case_name, earlier_ts, location_id=7), score="1")
    add_visit("window closes", "2015-04-01")
    add_document(add_visit("window closes", "2015-04-02"), score="1")
    add_document(add_visit("earlier screen"), score="3")
    add_visit("earlier screen", LATER)
    add_visit("later screen")
    add_document(add_visit("later screen", LATER), score="3")

    add_document(
        add_visit("checklists"), practical=["housing", "HOUSING "], family="other"
    )
    add_document(
        add_visit("spiritual"),
        emotional="spiritual/religious concerns",
        comment="asks for the chaplain",
    )
    for answers in (["Yes", "No"], ["Yes", "2"], [""], ["maybe"]):
        add_document(add_visit(f"attested {'+'.join(answers)}"), attested=answers)
    add_document(
        add_visit("disagreeing"),
        score=["7", "2"],
        declined=["Yes", "No"],
        comment=["a", "b"],
    )
    add_document(add_visit("two clinics"), score="3")
    add_document(add_visit("two clinics", LATER, location_id=2), score="9")
    add_document(add_visit("two specialties", location_id=6), score="3")
    add_visit("two specialties", LATER, location_id=6, service_id=3)
    add_document(add_visit("declined"), declined="Yes")
    for score in BAND_FLAGS_BY_SCORE:
        add_document(add_visit(f"score {score}"), score=score)
    add_document(add_visit("empty comment"), comment="")
    add_document(add_visit("null comment"), comment=[None])
    add_document(add_visit("no number", visit_number=None), score="5")
    add_document(add_visit("shares a number", visit_number="X1"), score="5")
    add_visit("shares it too", visit_number="X1")
    return records


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("audit")


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory, output):
    site = Site.from_folder(
        spark, build_march_cases().write(tmp_path_factory.mktemp("march"))
    )
    return run_audit(site, date(2015, 3, 1), date(2015, 3, 31), str(output)).toArrow()


@pytest.fixture(scope="module")
def case(report):
    """Return a function that selects columns from a test case's report rows, ordered by admission time."""
    rows = sorted(report.to_pylist(), key=lambda row: row["DateofService"])
    return lambda name, *columns: [
        tuple(row[column] for column in columns)
        for row in rows
        if row["Patient"] == name
    ]


def test_report_column_names_and_order(report):
    columns_by_position = dict(enumerate(report.column_names, 1))
    assert len(columns_by_position) == 71
    expected = {
        1: "Patient",
        10: "Specailty",
        20: "MultipleScreens",
        21: "Practical Problems",
        24: "Practical Problem - insurance/financial",
        28: "Family Problems",
        33: "Emotional Problems",
        40: "Spiritual Problems - spiritual/religious concerns",
        41: "Physical Problems",
        64: "Physical Problem - tingling in hands/feet",
        66: "Distress Screening Comment",
        71: "StressScreenCompleted",
    }
    assert {
        position: columns_by_position[position] for position in expected
    } == expected


def test_visit_without_answers_is_missed_and_has_nulls_not_zeros(report, case):
    assert case(
        "no answers", *OUTCOME_COLUMNS, *COMMENT_FLAGS, "FirstScreenLocation"
    ) == [(None, 1, 0, 0, 0, "Clinic A")]
    assert set(*case("no answers", *report.column_names[19:64], *BANDS)) == {None}


def test_single_score_completes_screen(case):
    assert case(
        "one score", "FirstScreen", *OUTCOME_COLUMNS, *BANDS, "MultipleScreens"
    ) == [("5", 1, 0, 1, 0, 1, 0, None)]


def test_period_includes_midnight_after_end_date(case):
    assert case("period ends", "DateofService") == [
        (at("2015-03-01"),),
        (at("2015-04-01"),),
    ]


def test_ineligible_and_unmatched_visits_are_dropped(case):
    assert case("dropped") == []


def test_first_matching_specialty_rule_takes_precedence(case):
    assert [case(f"service {service_id}", "Specailty") for service_id in range(6)] == [
        [(f" - {s}",)] for s in SPECIALTIES
    ]
    assert case("service 7", "Specailty") == [("",)]


def test_radiation_and_unknown_services_are_retained_with_null_subgroup(case):
    assert case("service 6", "Service", "ServiceSubGroup", "Specailty") == [
        ("Radiation Medicine", None, "")
    ]
    assert case("service 8", "Service", "ServiceSubGroup", "Specailty") == [
        (None, None, "")
    ]


def test_duplicate_lookup_row_duplicates_visit_and_doubles_count(case):
    assert case("label twice", "StressLvlCNT", "MultipleScreens") == [(2, None)] * 2


def test_scores_match_by_document_name_and_physical_problems_by_chart(case):
    columns = ("StressLvl", "Physical Problem - pain", *COMMENT_FLAGS)
    assert case("other name", *columns) == [(None, 1, 1, 0)]
    assert case("other chart", *columns) == [("5", None, 0, 0)]


def test_archive_type_99_maps_to_0_only_for_visits(case):
    assert case(
        "archive 99",
        "Physical Problem - pain",
        "Physical Problem - sleep",
        "Physical Problems",
    ) == [(1, 0, 1)]


def test_duplicate_score_is_second_screen_only_if_timestamp_differs(case):
    assert case("two documents", "StressLvlCNT", "MultipleScreens") == [(2, 1)]
    assert case("twice on one document", "StressLvlCNT", "MultipleScreens") == [
        (2, None)
    ]


def test_first_screen_uses_lexicographic_visit_number_order(case):
    assert (
        case("text order", "FirstScreen", *BANDS, "MultipleScreens", "StressLvlCNT")
        == [("9", 0, 0, 1, 1, 3)] * 2
    )


def test_null_score_does_not_count_as_screen(case):
    assert case("null score", *OUTCOME_COLUMNS) == [(0, 1, 0)]


def test_lookback_window_bounds_are_inclusive(case):
    assert (
        case("window opens", *OUTCOME_COLUMNS)
        == case("window closes", *OUTCOME_COLUMNS)
        == [(1, 0, 0)]
    )
    assert case("before the window", *OUTCOME_COLUMNS) == [(None, 1, 0)]


def test_lookback_total_applies_to_all_visits_of_patient(case):
    assert case("earlier screen", "StressLvl", *OUTCOME_COLUMNS) == [
        ("3", 2, 0, 1),
        (None, 2, 0, 1),
    ]
    assert case("later screen", "StressLvl", *OUTCOME_COLUMNS) == [
        (None, 1, 0, 1),
        ("3", 1, 0, 1),
    ]


def test_checklist_deduplicates_labels_and_distinguishes_unknown_from_unanswered(case):
    total_columns = (
        f"{name} Problems" for name in ("Practical", "Family", "Emotional", "Physical")
    )
    assert case("checklists", "Practical Problem - housing", *total_columns) == [
        (1, 1, 0, None, None)
    ]


def test_spiritual_concern_counts_as_problem_but_is_excluded_from_total(case):
    spiritual_column = "Spiritual Problems - spiritual/religious concerns"
    assert case(
        "spiritual", spiritual_column, "Emotional Problems", *COMMENT_FLAGS
    ) == [(1, 0, 1, 0)]


@pytest.mark.parametrize(
    "answers, row",
    [("Yes+No", (1, 0)), ("Yes+2", (2, 1)), ("", (0, 1)), ("maybe", (None, 1))],
)
def test_attestation_counts_only_when_max_value_is_one(case, answers, row):
    assert case(f"attested {answers}", "ScreenedInLast45Days", "ScreenMissed") == [row]


def test_conflicting_answers_fan_out_rows(case):
    assert (
        len(
            set(
                case(
                    "disagreeing",
                    "StressLvl",
                    "StressRefused",
                    "Distress Screening Comment",
                )
            )
        )
        == 8
    )
    assert (
        case("disagreeing", "FirstScreen", "StressLvlCNT", "MultipleScreens")
        == [("2", 2, 1)] * 8
    )


def test_first_screen_joins_only_to_visits_at_same_clinic(case):
    columns = (
        "StressLvl",
        "StressScreenCompleted",
        "MultipleScreens",
        BANDS[0],
        "FirstScreenLocation",
    )
    assert case("two clinics", *columns) == [
        ("3", 1, 1, 1, "Clinic A"),
        ("9", 0, None, None, "Clinic B"),
    ]


def test_multispecialty_clinic_is_reported_by_specialty(case):
    _, second_row = case("two specialties", "CurrentLocation", "FirstScreenLocation")
    assert second_row == (
        "Multispecialty Clinic - General Surgery",
        "Multispecialty Clinic - Medical Oncology",
    )


def test_declined_screen_is_neither_missed_nor_completed(case):
    assert case("declined", "StressRefused", *OUTCOME_COLUMNS) == [(1, None, 0, 0)]


@pytest.mark.parametrize("score", BAND_FLAGS_BY_SCORE)
def test_bands_compare_scores_numerically(case, score):
    assert case(f"score {score}", *BANDS, "StressScreenCompleted") == [
        (*BAND_FLAGS_BY_SCORE[score], 1)
    ]


def test_empty_comment_sets_flags_but_null_does_not(case):
    assert case("empty comment", *COMMENT_FLAGS) == [(1, 1)]
    assert case("null comment", *COMMENT_FLAGS) == [(0, 0)]


def test_visit_with_null_visit_number_is_missed_despite_score(case):
    assert case("no number", "StressLvl", *OUTCOME_COLUMNS, *COMMENT_FLAGS) == [
        (None, None, 1, 0, None, None)
    ]


def test_visits_with_same_visit_number_share_answers(case):
    columns = ("StressLvl", "ScreenMissed")
    assert (
        case("shares a number", *columns)
        == case("shares it too", *columns)
        == [("5", 0)] * 2
    )


def test_unparseable_answers_are_reported_with_visit_number(spark, output, case):
    unparseable_df = spark.read.parquet(
        f"{current_snapshot(spark, str(output))}/unreadable_answers"
    )
    rows = unparseable_df.select("visit_number", "item", "value").collect()
    assert set(map(tuple, rows)) == {
        (*case("attested maybe", "VisitNumber")[0], "attested", "maybe"),
        (*case("score 7/10", "VisitNumber")[0], "score", "7/10"),
    }
