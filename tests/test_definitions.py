"""Check every deterministic query against its reference SQL definition."""

import pytest

from caregauge.cli import discover_commands
from caregauge.compliance.definitions import FILTER_IMPACT_SQL
from caregauge.definitions import definition
from caregauge.plans.definitions import (
    LAST_WEEKS_REPORT,
    MONTHLY_REPORTS,
    REVISED_REPORT,
    STAGE_SIZES,
)
from caregauge.quality.definitions import COLUMN_PROFILES, LINK_COUNTS
from tests.support import assert_matches_sql, collect_rows

QUERIES = discover_commands()
# These queries are tested against error tolerances and held-out accuracy instead.
NONDETERMINISTIC_QUERIES = {
    "approx_patient_reach",
    "approx_charting_lag",
    "chart_review_sample",
    "unscored_visit_model",
    "high_score_model",
    "problem_profile_clusters",
    "comment_topics",
    "comment_problem_suggestions",
}
SQL_OVERRIDES = {
    "audit_stage_tables": STAGE_SIZES,
    "audit_monthly_backfill": MONTHLY_REPORTS,
    "audit_last_week": LAST_WEEKS_REPORT,
    "audit_report_export": definition("audit_report"),
    "audit_late_charting_merge": REVISED_REPORT,
    "audit_filter_impact": FILTER_IMPACT_SQL,
    "source_validation": COLUMN_PROFILES,
    "broken_links": LINK_COUNTS,
    "approx_comment_terms": definition("frequent_comment_terms"),
    "stream_answer_extract": definition("arrived_answers"),
    "stream_latest_score": definition("latest_scores"),
    "stream_high_score_alerts": definition("high_score_alerts"),
    "stream_daily_visits": definition("daily_visits"),
    "stream_visit_documentation": definition("visit_documentation"),
    "stream_care_episodes": definition("care_episodes"),
    "stream_missed_screens": definition("uncovered_visits"),
}
SQL = {
    name: SQL_OVERRIDES.get(name) or definition(name)
    for name in QUERIES
    if name not in NONDETERMINISTIC_QUERIES
}


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_dirty_data(spark, untidy, name):
    assert assert_matches_sql(QUERIES[name](spark, untidy), SQL[name], untidy) > 0


@pytest.mark.parametrize(
    "name",
    [
        "audit_report",
        "visit_lookback",
        "visit_problems",
        "frequent_problem_sets",
        "patient_identity_clusters",
    ],
)
def test_matches_sql_with_auto_broadcast_disabled(spark, settings, sample, name):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert assert_matches_sql(QUERIES[name](spark, sample), SQL[name], sample) > 0


@pytest.mark.parametrize(
    "name",
    [
        "audit_stage_tables",
        "audit_report_export",
        "source_validation",
        "broken_links",
        "cohort_attrition",
        "service_compliance_rollup",
        "frequent_problem_sets",
        "stream_answer_extract",
        "curated_source_load",
    ],
)
def test_matches_sql_with_no_visits(spark, empty, name):
    assert_matches_sql(QUERIES[name](spark, empty), SQL[name], empty)


def test_screen_counts_are_sorted_descending(spark, untidy):
    counts = [
        count
        for _, count in collect_rows(QUERIES["period_screen_count"](spark, untidy))
    ]
    assert counts == sorted(counts, reverse=True)


def test_worklist_is_sorted_by_position(spark, untidy):
    positions = [
        row[0] for row in collect_rows(QUERIES["missed_screen_worklist"](spark, untidy))
    ]
    assert positions == list(range(1, len(positions) + 1))
