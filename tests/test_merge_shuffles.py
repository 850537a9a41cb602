"""Tests for the shuffle cost of storing an audit and merging late-arriving documents into it."""

from caregauge.audit.screening import find_skewed_visit_numbers
from caregauge.plans.definitions import REVISED_REPORT
from caregauge.plans.queries import audit_late_charting_merge
from tests.support import assert_matches_sql, collect_rows, get_shuffle_columns


def test_each_report_version_shuffles_answers_once(spark, untidy, written_plans):
    assert_matches_sql(audit_late_charting_merge(spark, untidy), REVISED_REPORT, untidy)
    report_shuffles = [
        get_shuffle_columns(plan)
        for folder, plan in written_plans.items()
        if "/report/" in folder
    ]
    assert [
        sum("item" in columns for columns in shuffles) for shuffles in report_shuffles
    ] == [1, 1]


def test_detects_skewed_visit_numbers_by_visit_count_distinct_answers_or_answer_volume(
    spark,
):
    def make_rows(visit_number: str, count: int, *columns: str):
        return spark.range(count).selectExpr(
            f"'{visit_number}' AS visit_number", "DATE '2015-01-01' AS period", *columns
        )

    def make_answers(visit_number: str, count: int, value_expr: str):
        item_expr = "array('score', 'comment', 'declined')[int(id % 3)] AS item"
        return make_rows(
            visit_number,
            count,
            item_expr,
            f"string({value_expr}) AS value",
            "bigint(NULL) AS problems",
        )

    cohort_df = (
        make_rows("visited", 400)
        .union(make_rows("varied", 1))
        .union(make_rows("alike", 1))
        .union(make_rows("bulky", 1))
    )
    answers_df = (
        make_answers("varied", 600, "id")
        .union(make_answers("alike", 600, "1"))
        .union(make_answers("bulky", 120_000, "1"))
    )
    skewed_df = find_skewed_visit_numbers(cohort_df, answers_df).slices.select(
        "visit_number"
    )
    assert sorted(collect_rows(skewed_df)) == [("bulky",), ("varied",), ("visited",)]
