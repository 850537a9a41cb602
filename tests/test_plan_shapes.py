"""Test physical plan properties that cannot be verified from query results on small tables."""

import re

import pytest

from caregauge import Site
from caregauge.audit.base import AuditBase
from caregauge.audit.report import audit_report
from caregauge.history import coverage, progress
from caregauge.history.summary import visit_summary
from caregauge.period import DEFAULT_PERIOD, DEFAULT_RUN_DATE, Period, months
from caregauge.questionnaire import SCORE
from caregauge.sources.storage import materialize
from caregauge.sources.versioned import VersionedTable
from caregauge.streaming.answers import record_entries, with_entries
from tests.support import physical_plan


@pytest.fixture
def site(spark, settings, untidy):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    return Site.from_folder(spark, untidy)


def find_table_scans(plan: str, table: str) -> list[str]:
    return [node for node in plan.split("\n\n") if f"/{table}.parquet" in node]


def test_cohort_pushes_down_filters_and_avoids_shuffle(site):
    plan = physical_plan(AuditBase.of(site, DEFAULT_PERIOD).cohort)
    [visits_scan] = find_table_scans(plan, "visits")
    assert "GreaterThanOrEqual(admit_ts,2015-01-01T00:00)" in visits_scan
    assert "LessThanOrEqual(admit_ts,2016-01-01T00:00)" in visits_scan
    assert "hashpartitioning" not in plan


def test_history_scan_is_limited_to_lookback_window(site):
    [visits_scan] = find_table_scans(
        physical_plan(AuditBase.of(site, DEFAULT_PERIOD).answers), "visits"
    )
    assert "GreaterThanOrEqual(admit_ts,2014-11-17T00:00)" in visits_scan
    assert "LessThanOrEqual(admit_ts,2016-01-02T00:00)" in visits_scan
    assert "patient_name" not in visits_scan


def test_tables_are_scanned_once_for_all_months_and_items(site):
    plan = physical_plan(
        AuditBase.of(site, *months(DEFAULT_PERIOD.start, DEFAULT_PERIOD.end)).answers
    )
    assert [
        len(find_table_scans(plan, table))
        for table in ("visits", "clinical_documents", "list_values")
    ] == [1, 1, 1]
    assert "created_ts" not in find_table_scans(plan, "list_values")[0]


def test_plans_avoid_quadratic_joins_and_python_udfs(site):
    summary_df = visit_summary(site)
    result_dfs = [
        audit_report(AuditBase.of(site, DEFAULT_PERIOD)),
        coverage.visit_lookback(summary_df, 45),
        progress.last_score_as_of(summary_df),
        progress.high_score_followup(summary_df, 45),
    ]
    for plan in map(physical_plan, result_dfs):
        assert not re.search("Cartesian|NestedLoop|Python", plan)
        assert not re.search(r"Left keys \[1\]: \[patient_id", plan)


def is_bloom_filtered_before_shuffle(df, column_pattern: str) -> bool:
    """Check that all scans whose leading columns match ``column_pattern`` are Bloom-filtered before any shuffle."""
    nodes = df._jdf.queryExecution().executedPlan().toString().splitlines()
    scan_indices = [
        i
        for i, node in enumerate(nodes)
        if re.search(rf"FileScan parquet \[{column_pattern}", node)
    ]
    ancestors = [
        next(node for node in nodes[i::-1] if "Exchange" in node or "Join" in node)
        for i in scan_indices
    ]
    return bool(ancestors) and all(
        "BroadcastHashJoin" in node and "_bits" in node for node in ancestors
    )


def test_weekly_audit_applies_bloom_filter_before_shuffle(site):
    answers_df = AuditBase.of(site, Period.week_before(DEFAULT_RUN_DATE)).answers
    assert is_bloom_filtered_before_shuffle(
        answers_df, r"entry_id\S+,patient_id\S+,value"
    )
    assert is_bloom_filtered_before_shuffle(answers_df, r"observation_id\S+,value_text")


def test_micro_batch_avoids_full_shuffle_of_entries_and_versioned_table(site, tmp_path):
    batch_df = site["list_values"].filter("entry_id % 50 = 0")
    entries_df = materialize(
        record_entries(site, [SCORE]).select("item", "entry_id", "patient_id"),
        "entries",
    )
    table = VersionedTable(
        site.spark, str(tmp_path), entries_df.schema.toDDL(), ["entry_id"]
    )
    table.commit(entries_df, 0)
    assert is_bloom_filtered_before_shuffle(with_entries(batch_df, table), "item")
    pruned_df = table.read(near=batch_df.select("entry_id"))
    assert is_bloom_filtered_before_shuffle(pruned_df, "item")
    assert (
        pruned_df.count()
        == entries_df.join(batch_df, "entry_id", "left_semi").count()
        < entries_df.count()
    )
