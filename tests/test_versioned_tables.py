"""Tests for VersionedTable upserts, deletes and compaction, and for how much data lookups and commits touch."""

import re
from pathlib import Path
from random import Random

import pytest

from caregauge.sources import versioned
from caregauge.sources.storage import write_folders
from caregauge.sources.versioned import VersionedTable, covering_ranges
from tests.support import (
    assert_same_rows,
    assert_only_needed_files_remain,
    create_df,
    collect_rows,
    count_scanned_rows,
)

SCHEMA = "key int, value string"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path), SCHEMA, ["key"], buckets=1, compact_after=3
    )


def commit(table, version, *rows):
    table.commit(
        create_df(table.spark, SCHEMA, rows).selectExpr(
            "*", "value IS NULL AS _removed"
        ),
        version,
    )


def get_scanned_buckets(df) -> set[str]:
    return {re.search(r"bucket=\d+", path)[0] for path in df.inputFiles()}


def test_starts_empty(table):
    assert (table.version(), table.read().dtypes) == (
        None,
        [("key", "int"), ("value", "string")],
    )
    assert collect_rows(table.read()) == [] and table.superseded() == []


def test_commit_replaces_or_deletes_all_rows_for_a_key(table):
    commit(table, 0, (1, "a"), (1, "b"), (2, "c"), (3, "d"))
    commit(table, 1, (1, "e"), (2, None))
    commit(table, 2, (1, "f"), (1, "f"))
    assert_same_rows(collect_rows(table.read()), [(1, "f"), (1, "f"), (3, "d")])
    assert_same_rows(collect_rows(table.read(before=2)), [(1, "e"), (3, "d")])
    assert table.superseded() == []

    commit(table, 3, (2, "g"))
    assert table.superseded() == [f"{table.folder}/0000000003-changes/bucket=0"]
    commit(table, 4, (3, None))
    assert_same_rows(collect_rows(table.read()), [(1, "f"), (1, "f"), (2, "g")])
    assert len(table.superseded()) == 4
    assert_only_needed_files_remain(
        table.folder, table.superseded(), [table.read(), table.read(before=4)]
    )


@pytest.mark.parametrize(
    "stop",
    [
        lambda folder: (folder / "_SUCCESS").unlink(),
        lambda folder: (folder / "_contents.json").unlink(),
    ],
    ids=["in the rows", "before the contents"],
)
def test_incomplete_commit_is_ignored_and_can_be_retried(table, stop):
    commit(table, 0, (1, "a"))
    commit(table, 1, (1, "b"), (2, "lost"))
    stop(max(Path(table.folder).iterdir()))
    assert collect_rows(table.read()) == [(1, "a")]
    for _ in range(2):
        commit(table, 1, (1, "b"))
        assert collect_rows(table.read()) == [(1, "b")]
    with pytest.raises(ValueError, match="cannot go back"):
        commit(table, 0, (1, "c"))


def test_lookup_scans_one_bucket_when_reopened_with_different_bucket_count(
    spark, tmp_path
):
    df = spark.range(3200).selectExpr("int(id) AS key", "string(id) AS value")
    VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], buckets=16).commit(df, 0)
    reopened = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], buckets=5)
    commit(reopened, 1, (7, "seven"))
    result_df = reopened.read(near=create_df(spark, "key bigint", [(7,)]))
    assert (
        len(get_scanned_buckets(result_df)) == 1
        and count_scanned_rows(result_df) < 3200 / 12
    )
    assert collect_rows(result_df) == [(7, "seven")]


def test_covering_ranges_merges_smallest_gaps_first():
    numbers = [40, 1, 2, 3, 5, 20, 24]
    assert covering_ranges(numbers) == [(1, 3), (5, 5), (20, 20), (24, 24), (40, 40)]
    assert covering_ranges(numbers, most=3) == [(1, 5), (20, 24), (40, 40)]
    assert (covering_ranges(numbers, most=1), covering_ranges([])) == ([(1, 40)], [])


def test_lookup_across_all_buckets_skips_most_parquet_pages(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], buckets=2)
    keys = range(0, 3_000_000, 500_000)
    table.commit(
        spark.range(3_000_000).selectExpr("int(id) AS key", "'old' AS value"), 0
    )
    commit(table, 1, (keys[0], None), (keys[1], "new"))
    result_df = table.read(near=create_df(spark, "key int", zip(keys)))
    assert (
        len(get_scanned_buckets(result_df)) == 2
        and count_scanned_rows(result_df) < 3_000_000 / 8
    )
    assert sorted(row for row in collect_rows(result_df) if row[0] in keys) == list(
        zip(keys[1:], ["new"] + ["old"] * 4)
    )


def test_lookup_returns_all_keys_when_slots_exceed_range_limit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], buckets=32)
    keys = range(0, 5000, 10)
    table.commit(spark.range(5000).selectExpr("int(id) AS key", "'old' AS value"), 0)
    assert {
        key
        for key, _ in collect_rows(
            table.read(near=create_df(spark, "key int", zip(keys)))
        )
    } >= set(keys)


def test_lookup_reads_layers_without_slot_column(table, monkeypatch):
    def write_without_slot_column(df, folder, partition_by, _):
        write_folders(df.drop("_slot"), folder, partition_by, table.keys)

    with monkeypatch.context() as patch:
        patch.setattr(versioned, "write_folders", write_without_slot_column)
        commit(table, 0, (1, "a"), (2, "b"))
    commit(table, 1, (2, "c"))
    assert_same_rows(
        collect_rows(table.read(near=create_df(table.spark, "key int", [(1,), (2,)]))),
        [(1, "a"), (2, "c")],
    )


def test_compaction_is_staggered_across_buckets(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), SCHEMA, ["key"], buckets=4, compact_after=2
    )
    rng, expected = Random(1), {}
    for version in range(7):
        changes = {
            rng.randrange(60): rng.choice([None, f"v{version}", f"w{version}"])
            for _ in range(40)
        }
        commit(table, version, *changes.items())
        expected |= changes
    assert_same_rows(
        collect_rows(table.read()), [row for row in expected.items() if row[1]]
    )
    compacted_bucket_counts = [
        len(list(folder.glob("bucket=*"))) for folder in tmp_path.glob("*-compacted")
    ]
    assert compacted_bucket_counts == [2] * 5
    assert len(table.read().inputFiles()) <= 4 * 2
    assert_only_needed_files_remain(
        table.folder, table.superseded(), [table.read(), table.read(before=6)]
    )


def test_exchange_writes_only_changed_rows(table):
    commit(table, 0, (1, "same"), (2, "old"), (3, "gone"), (9, "not asked"))
    new_df = create_df(table.spark, SCHEMA, [(1, "same"), (2, "new"), (4, None)])
    assert_same_rows(
        collect_rows(table.exchange(table.read().filter("key < 9"), new_df, 1)),
        [(2, "new"), (4, None)],
    )
    assert_same_rows(
        collect_rows(table.read()),
        [(1, "same"), (2, "new"), (4, None), (9, "not asked")],
    )
