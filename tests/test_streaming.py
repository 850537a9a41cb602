"""Tests that streaming results are independent of arrival order, batching, restarts and replays."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from time import sleep

import pytest

from caregauge import SourceError
from caregauge.definitions import definition
from caregauge.sources.versioned import VersionedTable
from caregauge.streaming import queries
from caregauge.streaming.feed import TriggerConfig
from tests.records import Records, at, write_rows
from tests.support import assert_matches_sql, collect_rows
from tests.untidy import generate_dirty_records


def delete_last_commit(output: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    [commits_dir] = output.glob("*/checkpoint/commits")
    last_batch_id = max(
        (path.name for path in commits_dir.iterdir() if path.name.isdigit()), key=int
    )
    for name in (last_batch_id, f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "query, statement, streams",
    [
        (queries.stream_answer_extract, "arrived_answers", ["list_values"]),
        (queries.stream_latest_score, "latest_scores", ["list_values"]),
        (queries.stream_high_score_alerts, "high_score_alerts", ["list_values"]),
        (queries.stream_daily_visits, "daily_visits", ["visits"]),
        (queries.stream_care_episodes, "care_episodes", ["visits"]),
        (
            queries.stream_visit_documentation,
            "visit_documentation",
            ["visits", "clinical_documents"],
        ),
        (queries.stream_missed_screens, "uncovered_visits", ["visits", "list_values"]),
    ],
)
def test_stream_matches_sql_after_out_of_order_input_and_batch_replay(
    spark, tmp_path, query, statement, streams
):
    source = tmp_path / "source"
    output = tmp_path / "output"
    tables = generate_dirty_records(seed=2).rows

    def write_batch(part: int) -> None:
        for table in streams:
            write_rows(tables[table][part::3], table, source, part)

    for table in tables.keys() - streams:
        write_rows(tables[table], table, source)
    write_batch(0)
    write_batch(1)
    query(spark, str(source), str(output), TriggerConfig(files_per_batch=1))
    delete_last_commit(output)
    write_batch(2)
    assert (
        assert_matches_sql(
            query(spark, str(source), str(output)), definition(statement), str(source)
        )
        > 0
    )


class IncrementalStreamRunner:
    """Writes source rows in batches and reruns a streaming query after each one."""

    def __init__(
        self, spark, folder: Path, query, records: Records, *streaming_tables: str
    ):
        self.source, self.part = folder / "source", 0
        self.run = lambda: query(spark, str(self.source), str(folder / "output"))
        for table, rows in records.rows.items():
            write_rows([] if table in streaming_tables else rows, table, self.source)

    def after(self, **rows_by_table: list[dict]) -> list[tuple]:
        self.part += 1
        for table, rows in rows_by_table.items():
            write_rows(rows, table, self.source, self.part)
        return sorted(collect_rows(self.run()))


def test_late_score_retracts_alert(spark, tmp_path):
    records = Records()
    times = [at("2015-01-01"), at("2015-04-01"), at("2015-02-15")]
    for time in times:
        records.document(records.visit(1), created_ts=time, score="9")
    *on_time_rows, late_row = records.rows["list_values"]
    runner = IncrementalStreamRunner(
        spark, tmp_path, queries.stream_high_score_alerts, records, "list_values"
    )
    assert runner.after(list_values=on_time_rows) == [
        (1, times[0], 9, None),
        (1, times[1], 9, times[0]),
    ]
    assert runner.after(list_values=[late_row]) == [(1, times[0], 9, None)]


def test_late_visit_merges_two_episodes(spark, tmp_path):
    records = Records()
    first, last, middle = (
        records.visit(1, day) for day in ("2015-01-01", "2015-04-01", "2015-02-15")
    )
    runner = IncrementalStreamRunner(
        spark, tmp_path, queries.stream_care_episodes, records, "visits"
    )
    assert len(runner.after(visits=[first, last])) == 2
    assert runner.after(visits=[middle, first]) == [
        (1, first["admit_ts"], last["admit_ts"], 3)
    ]


def test_worklist_adds_and_removes_visit_as_coverage_changes(spark, tmp_path):
    records = Records()
    visit = records.visit(1)
    earlier_visit = records.visit(1, "2015-03-01 09:00")
    records.document(visit, attested=["Yes", "2"])
    records.document(earlier_visit, score="4")
    attestation, conflicting_answer, score = records.rows["list_values"]
    runner = IncrementalStreamRunner(
        spark, tmp_path, queries.stream_missed_screens, records, "visits", "list_values"
    )
    assert runner.after(visits=[visit], list_values=[attestation, score]) == []
    assert [row[0] for row in runner.after(list_values=[conflicting_answer])] == [
        visit["visit_id"]
    ]
    assert runner.after(visits=[earlier_visit]) == []


def test_single_row_batch_reads_one_bucket_per_table_and_reuses_index(
    spark, tmp_path, monkeypatch
):
    records = Records()
    for patient_id in range(80):
        records.document(records.visit(patient_id), score="3")
    *score_rows, late_row = records.rows["list_values"]
    runner = IncrementalStreamRunner(
        spark, tmp_path, queries.stream_missed_screens, records, "visits", "list_values"
    )
    assert (
        len(runner.after(visits=records.rows["visits"], list_values=score_rows[:40]))
        == 40
    )
    index_files = set(tmp_path.glob("output/*/entries/*/*/part-*"))
    scanned = {}
    original_read = VersionedTable.read

    def spy_read(table, before=None, near=None):
        df = original_read(table, before, near)
        if spark.streams.active:
            table_buckets = (
                Path(path).parent.name
                for path in df.inputFiles()
                if table.folder in path
            )
            scanned.setdefault(Path(table.folder).name, set()).update(table_buckets)
        return df

    monkeypatch.setattr(VersionedTable, "read", spy_read)
    assert len(runner.after(list_values=[late_row])) == 39
    assert {name: len(buckets) for name, buckets in scanned.items()} == dict(
        entries=1, facts=1, coverage=1, worklist=1
    )
    assert (
        len(index_files) == 8
        and set(tmp_path.glob("output/*/entries/*/*/part-*")) == index_files
    )


def test_stream_picks_up_entries_added_between_runs(spark, tmp_path):
    records = Records()
    visit = records.visit(1)
    runner = IncrementalStreamRunner(
        spark, tmp_path, queries.stream_latest_score, records, "list_values"
    )
    assert runner.after() == []
    records.document(visit, score="8")
    new_rows = {
        name: records.rows[name]
        for name in ("clinical_documents", "observation_entries", "list_values")
    }
    assert [row[2] for row in runner.after(**new_rows)] == [8]


def test_polling_stream_ingests_new_files_while_running(spark, tmp_path):
    records = Records()
    source = records.write(tmp_path / "source")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            queries.stream_daily_visits,
            spark,
            source,
            str(tmp_path),
            TriggerConfig(every="1 second"),
        )
        while not (spark.streams.active or future.done()):
            sleep(0.1)
        for stream in spark.streams.active:
            try:
                for patient_id in (1, 2):
                    write_rows(
                        [records.visit(patient_id)], "visits", source, patient_id
                    )
                    stream.processAllAvailable()
            finally:
                stream.stop()
    assert [row[2:] for row in collect_rows(future.result())] == [(2, 2)]


def test_missing_source_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SourceError, match="table visits"):
        queries.stream_daily_visits(spark, str(tmp_path))
