"""Tests for the shuffle cost of a star schema load and the correctness of its optimizations."""

from datetime import date

from caregauge import Site
from caregauge.audit.queries import visit_screening
from caregauge.definitions import definition
from caregauge.operators import joins
from caregauge.operators.bloom import bloom_prefilter, bloom_anti_join
from caregauge.plans.queries import screening_data_mart
from caregauge.plans.star_schema import ScreeningMart
from tests.records import Records
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_rows,
    get_shuffle_columns,
)
from tests.test_operators import max_partition_share
from tests.test_plan_shapes import is_bloom_filtered_before_shuffle


def test_two_loads_join_answers_once_and_do_not_shuffle_wide_keys(
    spark, untidy, written_plans
):
    assert_matches_sql(
        screening_data_mart(spark, untidy), definition("screening_data_mart"), untidy
    )
    [summary_plan] = [
        plan for plan in written_plans.values() if "/list_values.parquet" in plan
    ]
    assert (
        sum("entry_id" in columns for columns in get_shuffle_columns(summary_plan)) == 2
    )
    fact_shuffles = [
        get_shuffle_columns(plan)
        for folder, plan in written_plans.items()
        if "_facts/" in folder
    ]
    assert [
        ["provider_key" in columns for columns in shuffles]
        for shuffles in fact_shuffles
    ] == [[False]] * 4


def test_late_arriving_visit_updates_later_facts_and_reload_drops_deleted_problem(
    spark, tmp_path
):
    records = Records()
    records.visit(1, "2015-01-05 09:00", mrn="FIRST")
    records.document(
        records.visit(1, "2015-02-05 09:00", mrn="SECOND"),
        score="2",
        physical=["pain", "sleep"],
    )
    records.visit(1, "2015-03-05 09:00", mrn=None)
    site = Site.from_folder(spark, records.write(tmp_path / "site"))
    mart = ScreeningMart(spark, str(tmp_path / "mart"))
    mart.load(site.with_tables(visits=site["visits"].filter("month(admit_ts) <> 2")))
    mart.load(site, date(2015, 2, 1), date(2015, 2, 28))
    records.rows["list_values"].pop()
    corrected_folder = records.write(tmp_path / "corrected")
    mart.load(
        Site.from_folder(spark, corrected_folder), date(2015, 2, 5), date(2015, 2, 5)
    )
    assert (
        assert_matches_sql(
            mart.visits(), definition("screening_data_mart"), corrected_folder
        )
        == 3
    )


def test_semi_join_applies_bloom_filter_before_shuffle(spark, settings, untidy):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    values_df = Site.from_folder(spark, untidy)["list_values"]
    keys_df = spark.range(9).toDF("entry_id")
    joined_df = bloom_prefilter(values_df, keys_df, "entry_id").join(
        keys_df, "entry_id", "left_semi"
    )
    assert is_bloom_filtered_before_shuffle(joined_df, "entry_id")


def test_bloom_anti_join_keeps_nulls_duplicates_and_false_positives(spark):
    df = (
        spark.range(40_000)
        .toDF("key")
        .union(create_df(spark, "key bigint", [(None,), (None,), (1,), (2,)]))
    )
    unmatched_df = bloom_anti_join(df, df.filter("key IS NULL OR key % 2 = 0"), "key")
    assert_same_rows(
        collect_rows(unmatched_df), list(zip([None, None, 1, *range(1, 40_000, 2)]))
    )


def test_join_spreads_skewed_parent_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    children_df = spark.range(400_000).selectExpr("id", "least(id, 2) AS parent")
    parents_df = create_df(
        spark,
        "parent bigint, name string",
        [(1, "small"), (2, "large"), (2, "large"), (3, "childless")],
    )
    joined_df = joins.join_parents(
        children_df,
        parents_df,
        "parent",
        joins.find_skewed_parents({"parent": children_df})["parent"],
    )
    assert_same_rows(
        collect_rows(joined_df.groupBy("name", "_copies").count()),
        [("small", 1, 1), ("large", 2, 399_998)],
    )
    assert max_partition_share(joined_df) < 0.5


def test_salting_parent_keys_does_not_change_answers(spark, untidy, monkeypatch):
    monkeypatch.setattr(joins, "_PROBED", 1.0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 1)
    assert_matches_sql(
        visit_screening(spark, untidy), definition("visit_screening"), untidy
    )
