"""Tests for snapshot publishing with interrupted, overlapping and concurrent runs."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest

from caregauge.sources import files
from caregauge.sources.editions import (
    ConcurrentWriteError,
    current_snapshot,
    next_edition,
    superseded_snapshots,
)


def publish(spark, folder: Path, text: str) -> str:
    with next_edition(spark, str(folder)) as snapshot:
        Path(snapshot, "content").write_text(text)
    return snapshot


def published(spark, folder: Path) -> str:
    return Path(current_snapshot(spark, str(folder)), "content").read_text()


def test_lists_names_with_special_characters(spark, tmp_path):
    folder = tmp_path / "a, b%20"
    names = ["1,2", "x y", "{z}"]
    assert files.names(spark, str(folder)) == files.names(spark, str(tmp_path)) == []
    for name in names:
        (folder / name).mkdir(parents=True)
    assert files.names(spark, str(folder)) == names


def test_no_current_snapshot_before_first_commit(spark, tmp_path):
    with next_edition(spark, str(tmp_path)), pytest.raises(FileNotFoundError):
        current_snapshot(spark, str(tmp_path))


def test_conflicting_write_is_rejected_and_rolled_back(spark, tmp_path):
    first_snapshot = publish(spark, tmp_path, "first")
    with pytest.raises(ConcurrentWriteError), next_edition(
        spark, str(tmp_path)
    ) as slow_snapshot:
        assert superseded_snapshots(spark, str(tmp_path)) == []
        publish(spark, tmp_path, "quick")
        Path(slow_snapshot, "content").write_text("slow")
    assert published(spark, tmp_path) == "quick" and not Path(slow_snapshot).exists()
    assert superseded_snapshots(spark, str(tmp_path)) == [first_snapshot]


def test_incomplete_commit_is_skipped(spark, tmp_path):
    publish(spark, tmp_path, "first")
    (tmp_path / "commits" / "0000000002").touch()
    assert published(spark, tmp_path) == "first"
    publish(spark, tmp_path, "second")
    assert published(spark, tmp_path) == "second"


def test_exactly_one_concurrent_writer_creates_the_file(spark, tmp_path):
    barrier = Barrier(6)
    path = str(tmp_path / "with space" / "commit")

    def try_create(writer_id: int) -> bool:
        barrier.wait()
        return files.create_exclusively(spark, path, str(writer_id))

    with ThreadPoolExecutor(6) as pool:
        created = list(pool.map(try_create, range(6)))
    assert sum(created) == 1 and files.read_text(spark, path) == str(
        created.index(True)
    )


def test_exclusive_create_rejects_second_writer_on_hadoop_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.editions.link./shared", tmp_path.as_uri()
    )
    path = "viewfs://editions/shared/commit"
    assert [
        files.create_exclusively(spark, path, text) for text in ("first", "second")
    ] == [True, False]
    assert (tmp_path / "commit").read_text() == "first"
