"""Test the operators against brute-force implementations on random data with a skewed key."""

from collections import Counter
from datetime import date, timedelta
from itertools import combinations, groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from caregauge import Site
from caregauge.identity.record_history import build_record_versions
from caregauge.operators import itemsets
from caregauge.operators.calendar import sum_covering_spans, merge_spans
from caregauge.operators.components import connected_components
from caregauge.operators.joins import left_join_salting_nulls, salted_join
from caregauge.operators.ranking import number_rows
from caregauge.operators.sequences import (
    find_runs,
    with_latest_before,
    with_history,
    with_previous,
)
from caregauge.plans.research import release_histories
from tests.records import Records, at
from tests.support import assert_same_rows, create_df, collect_rows


@pytest.fixture(autouse=True)
def real_shuffles(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="module")
def events():
    """Return sorted (key, time, id, value) tuples. About half share one key, and about half share one timestamp."""
    rng = Random(7)
    base_times = [
        at("2015-03-07 22:00") + timedelta(minutes=10 * step) for step in range(90)
    ]
    times = [
        time - timedelta(microseconds=offset)
        for time in base_times
        for offset in (0, 1)
    ] + [base_times[40]] * 180
    keys = [1] * 30 + list(range(2, 30))
    return sorted(
        (rng.choice(keys), rng.choice(times), id, rng.choice([0, 0, 1]))
        for id in range(900)
    )


@pytest.fixture(params=[8, 150])
def event_rows(request, spark, settings, events):
    """Return the events in random order. The partition count gives a few large blocks or many sparse ones."""
    settings({"spark.sql.shuffle.partitions": request.param})
    return create_df(
        spark,
        "key bigint, time timestamp_ntz, id bigint, value int",
        Random(8).sample(events, len(events)),
    )


def max_partition_share(df) -> float:
    sizes = Counter(
        row.task
        for row in df.select("*", F.spark_partition_id().alias("task")).collect()
    ).values()
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = create_df(
        spark,
        "id bigint, key bigint",
        [(id, [None, 1, 2, id][id % 4]) for id in range(600)],
    )
    right_df = create_df(
        spark,
        "key bigint, fact string",
        [(1, "a"), (1, "b"), (3, "c"), (None, "d"), (-1, "e")],
    )
    salted_df = salted_join(
        left_df, right_df, ["key"], how, spread_by=["id"], rows_per_slice=20
    )
    assert_same_rows(
        collect_rows(salted_df), collect_rows(left_df.join(right_df, "key", how))
    )


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="cannot be salted"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full", spread_by=["id"])
    with pytest.raises(TypeError, match="same types"):
        salted_join(
            spark.range(1),
            create_df(spark, "id int", [(0,)]),
            ["id"],
            "inner",
            spread_by=["id"],
        )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(20_000).selectExpr("id", "if(id < 10000, 0, id) AS key")
    lookup_df = skewed_df.groupBy("key").agg(F.max("id"))
    assert max_partition_share(skewed_df.join(lookup_df, "key")) > 0.5
    assert (
        max_partition_share(
            salted_join(
                skewed_df,
                lookup_df,
                ["key"],
                "inner",
                spread_by=["id"],
                rows_per_slice=100,
            )
        )
        < 0.2
    )


def test_null_join_keys_are_salted_and_never_match(spark):
    left_df = spark.range(4_000).selectExpr(
        "id", "if(id < 2000, NULL, string(id)) AS key"
    )
    # A null key must not match even when a right-side key equals its salt value.
    right_df = spark.range(4_000).selectExpr(
        "if(id < 2000, string(xxhash64(id)), string(id)) AS key", "id AS fact"
    )
    joined_df = left_join_salting_nulls(left_df, right_df, ["key"], spread_by=["id"])
    assert_same_rows(
        collect_rows(joined_df),
        collect_rows(left_df.join(right_df, "key", "left").select("id", "key", "fact")),
    )
    assert max_partition_share(joined_df) < 0.2


def test_with_previous_adds_previous_row_per_key(events, event_rows):
    previous_ids = {
        later[2]: earlier[2]
        for earlier, later in pairwise(events)
        if earlier[0] == later[0]
    }
    result_df = with_previous(event_rows, "key", "time", "id", ["id"]).selectExpr(
        "id", "previous.id AS before"
    )
    assert_same_rows(
        collect_rows(result_df), [(id, previous_ids.get(id)) for _, _, id, _ in events]
    )


def test_with_history_adds_position_and_first_and_last_preceding_values(
    events, event_rows
):
    expected = []
    for _, group in groupby(events, lambda event: event[0]):
        marks = []
        for position, (_, _, id, value) in enumerate(group, 1):
            expected.append(
                (id, position, *((marks[0], marks[-1]) if marks else (None, None)))
            )
            marks += [id] * (value and id % 4 == 0)
    marked_df = event_rows.selectExpr(
        "*", "if(value = 1 AND id % 4 = 0, id, NULL) AS mark"
    )
    result_df = with_history(
        marked_df, "key", ["time", "id"], first=["mark"], last=["mark"]
    )
    assert_same_rows(
        collect_rows(result_df.select("id", "position", "first_mark", "last_mark")),
        expected,
    )


def test_with_latest_before_uses_strictly_earlier_events(events, event_rows):
    def find_latest_id(key, time):
        return max(
            ((t, id) for k, t, id, value in events if k == key and t < time and value),
            default=(None, None),
        )[1]

    result_df = with_latest_before(
        event_rows, "key", "time", "id", F.expr("if(value = 1, struct(time, id), NULL)")
    )
    expected = [(id, find_latest_id(key, time)) for key, time, id, _ in events]
    assert_same_rows(
        collect_rows(result_df.selectExpr("id", "latest.id AS latest")), expected
    )


def test_runs_continue_across_blocks(events, event_rows):
    last_ids = {key: id for key, _, id, _ in events}
    expected = []
    for (key, value), group in groupby(events, lambda event: (event[0], event[3])):
        _, times, ids, _ = zip(*group)
        expected.append(
            (
                key,
                value,
                times[0],
                ids[0],
                times[-1],
                len(ids),
                ids[-1] == last_ids[key],
                sum(ids),
            )
        )
    assert_same_rows(
        collect_rows(
            find_runs(event_rows, "key", "time", "id", "value", {"total": "id"})
        ),
        expected,
    )


def test_rows_with_same_key_and_timestamp_are_distributed_across_partitions(spark):
    df = spark.range(8_000).selectExpr(
        "1 AS key", "TIMESTAMP_NTZ '2015-01-01' AS time", "id"
    )
    assert max_partition_share(with_previous(df, "key", "time", "id", ["id"])) < 0.5
    assert (
        max_partition_share(with_latest_before(df, "key", "time", "id", F.col("id")))
        < 0.5
    )
    assert max_partition_share(with_history(df, "key", ["time", "id"])) < 0.5


def test_same_day_visits_of_one_patient_are_ordered_across_partitions(spark, tmp_path):
    records = Records()
    for i in range(2_000):
        records.visit(1, mrn=f"M{i // 2}")
    site = Site.from_folder(spark, records.write(tmp_path / "site"))
    release_df = release_histories(site, "made up for the test", str(tmp_path))
    rows_per_task = [
        count for _, count in release_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert max(rows_per_task) < 1_000 and sorted(
        collect_rows(release_df.select("visit_order"))
    ) == list(zip(range(1, 2_001)))
    versions_df = build_record_versions(site["visits"])
    assert max_partition_share(versions_df) < 0.5
    expected = [(i + 1, f"M{i}", 2) for i in range(1_000)]
    assert_same_rows(
        collect_rows(versions_df.select("version", "mrn", "visit_count")), expected
    )


def day(offset: int) -> date:
    return date(2015, 1, 1) + timedelta(days=offset)


def test_sum_covering_spans_totals_weights_per_key_and_day(spark):
    rng = Random(3)
    spans = [
        (rng.choice([1, 1, 2, None]), *(day(rng.randrange(30)) for _ in range(2)), n)
        for n in range(80)
    ]
    days = [
        (rng.choice([1, 2, 3, None]), day(rng.randrange(-2, 33))) for _ in range(200)
    ]
    totals_df = sum_covering_spans(
        create_df(spark, "key bigint, day date", days),
        create_df(
            spark, "key bigint, first_date date, last_date date, weight bigint", spans
        ),
        "key",
        "day",
        ["weight"],
    )
    expected = [
        (
            key,
            as_of,
            sum(
                weight
                for span_key, first, last, weight in spans
                if span_key == key and first <= as_of <= last
            ),
        )
        for key, as_of in set(days)
        if key is not None
    ]
    assert_same_rows(collect_rows(totals_df), expected)


def test_spans_merge_when_nested_duplicated_or_within_gap(spark):
    spans = [(1, 0, 10), (1, 2, 3), (1, 12, 13), (1, 16, 17), (1, 16, 17), (2, 11, 11)]
    df = create_df(
        spark,
        "key int, first date, last date",
        [(key, day(first), day(last)) for key, first, last in spans],
    )
    merged_df = merge_spans(df, "key", "first", "last", "INTERVAL 2 DAY", F.count("*"))
    assert_same_rows(
        collect_rows(merged_df),
        [(1, day(0), day(13), 3), (1, day(16), day(17), 2), (2, day(11), day(11), 1)],
    )


def test_rows_are_numbered_across_range_partitions(spark):
    names = [None, "", "Z", "a", "é", "\uffff", "😀", *(f"n{i:03}" for i in range(500))]
    df = create_df(spark, "name string", zip(Random(1).sample(names, len(names))))
    assert_same_rows(
        collect_rows(number_rows(df, ["name"], "position")),
        list(enumerate([None, *sorted(names[1:])], 1)),
    )


@pytest.mark.parametrize("hub_degree", [10, 10_000])
def test_connected_components_of_path_star_and_cycle_graphs(spark, hub_degree):
    ids = Random(5).sample(range(-500, 500), 700)
    path = ids[:300]
    star = ids[300:650]
    cycle = ids[650:]
    edges = [
        *pairwise(path),
        *((max(star), leaf) for leaf in star),
        *pairwise([*cycle, cycle[0], cycle[1]]),
    ]
    expected = [
        (node, min(component))
        for component in (path, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        collect_rows(
            connected_components(
                create_df(spark, "a bigint, b bigint", edges), hub_degree
            )
        ),
        expected,
    )


def test_frequent_itemsets_with_multiple_blocks_per_level(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "CANDIDATES_PER_BLOCK", 25)
    monkeypatch.setattr(itemsets, "BASKETS_PER_BLOCK", 50)
    rng = Random(6)
    item_ids = [0, 1, 7, 8, 31, 32, 39]
    baskets = [sorted(rng.sample(item_ids, rng.randrange(7))) for _ in range(333)]
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 8)
        for subset in combinations(basket, size)
    )
    baskets_df = create_df(
        spark,
        "basket bigint",
        [(sum(1 << item for item in basket),) for basket in baskets],
    )
    expected = [
        (sum(1 << item for item in subset), count)
        for subset, count in counts.items()
        if count >= 30
    ]
    assert_same_rows(
        collect_rows(
            itemsets.frequent_itemsets(baskets_df.groupBy("basket").count(), 40, 30)
        ),
        expected,
    )


def test_frequent_itemsets_finds_all_subsets_of_sixteen_items_with_three_percent_support(
    spark,
):
    shared_mask = sum(1 << item for item in range(8, 40, 2))
    baskets_df = create_df(
        spark, "basket bigint, copies bigint", [(shared_mask, 30), (1, 951), (2, 19)]
    )
    support_counts = dict(collect_rows(itemsets.frequent_itemsets(baskets_df, 40, 20)))
    assert support_counts.pop(1) == 951 and len(support_counts) == 65_535
    assert all(
        itemset & shared_mask == itemset and count == 30
        for itemset, count in support_counts.items()
    )
