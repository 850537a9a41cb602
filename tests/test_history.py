"""Hand-computed tests for the history functions, covering edge cases that random data rarely hits."""

from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException

from caregauge.audit.patients import sum_over_windows
from caregauge.history import coverage, monitoring, progress
from tests.records import at
from tests.support import create_df, collect_rows

START = at("2015-01-05")
SUMMARY_SCHEMA = (
    "visit_id bigint, patient_id bigint, location_id bigint, provider_name string, care_level_code string, "
    "admit_ts timestamp_ntz, score int, attested int, declined int"
)


def visit(
    day: float,
    score: int | None,
    patient_id: int = 1,
    provider: str = "A",
    care: str | None = None,
) -> tuple:
    return patient_id, 1, provider, care, START + timedelta(days=day), score, 0, 0


@pytest.fixture
def summary(spark):
    return lambda *visits: create_df(
        spark, SUMMARY_SCHEMA, [(id, *row) for id, row in enumerate(visits)]
    )


def test_coverage_has_no_gap_at_46_days_and_one_day_gap_at_47(summary):
    intervals_df = coverage.coverage_intervals(
        summary(visit(0, 1), visit(46.9, 1), visit(93, 1)), 45
    )
    assert collect_rows(
        intervals_df.orderBy("covered_from").select("screens", "gap_days")
    ) == [(2, None), (1, 1)]


def test_schedule_counts_from_last_required_screen_not_last_visit(summary):
    visits_df = summary(*(visit(day, None) for day in (0, 40, 45.9, 46, 80, 91, 92)))
    schedule_df = coverage.required_screen_schedule(visits_df, 45).orderBy(
        "screen_number"
    )
    assert collect_rows(schedule_df.select("visit_id", "covered_visits")) == [
        (0, 3),
        (3, 3),
        (6, 1),
    ]


def test_censored_patients_leave_risk_set_without_lowering_survival_curve(summary):
    first_visits = [visit(0, None, patient_id) for patient_id in range(4)]
    visits_df = summary(
        *first_visits, visit(1, 5, 0), visit(2, None, 1), visit(3, 5, 2), visit(4, 5, 3)
    )
    curve_df = progress.time_to_first_score(visits_df).orderBy("elapsed_days")
    assert collect_rows(curve_df.select("at_risk", "unscored_share")) == [
        (4, 0.75),
        (3, 0.75),
        (2, 0.375),
        (1, 0),
    ]


def test_control_chart_flags_sharp_drop_but_not_normal_variation(summary):
    # Binomial control limits would be about 7 percentage points from the centre line and flag every week.
    percent_scored = [60, 60, 60, 80, 80, 80] * 4 + [5]
    visits = [
        visit(7 * week, 5 if i % 100 < percent else None)
        for week, percent in enumerate(percent_scored)
        for i in range(400)
    ]
    signals_df = monitoring.screening_control_chart(summary(*visits)).filter(
        "signal <> 0"
    )
    assert collect_rows(signals_df.select("week_start", "signal")) == [
        (date(2015, 6, 22), -1)
    ]


def test_case_mix_adjustment_does_not_flag_provider_with_rarely_screened_care_level(
    summary,
):
    caseloads = {
        "draws blood": ("LabOnly", 10),
        "lax": ("NewPatient", 40),
        "keen": ("NewPatient", 90),
    }
    visits = [
        visit(0, 5 if i < scored_count else None, provider=provider, care=care)
        for provider, (care, scored_count) in caseloads.items()
        for i in range(100)
    ]
    signals_df = monitoring.provider_case_mix(summary(*visits)).select(
        "provider_name", "signal"
    )
    assert dict(collect_rows(signals_df)) == {"draws blood": 0, "lax": -1, "keen": 1}


def test_lookback_bigint_overflow_error_identifies_the_record(spark):
    day = START.date()
    cohort_df = create_df(
        spark,
        "patient_id bigint, admit_date date, mrn string, period date",
        [(1, day, "M1", day)] * 3,
    )
    intervals_df = create_df(
        spark,
        "patient_id bigint, first_date date, last_date date, scores bigint",
        [(1, day, day, 2**62)],
    )
    assert collect_rows(
        sum_over_windows(cohort_df.limit(1), intervals_df, "scores")
    ) == [("M1", day, 2**62)]
    with pytest.raises(PySparkException, match="record M1 is too large"):
        sum_over_windows(cohort_df, intervals_df, "scores").collect()
