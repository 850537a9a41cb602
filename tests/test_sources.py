import csv
import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caregauge import Policy, Site, SourceError
from caregauge.history.queries import visit_lookback
from caregauge.sources import tables
from caregauge.sources.csv_files import read_csv, write_csv
from caregauge.sources.storage import checkpoint_folder, held, materialize, write_table
from tests.records import Records
from tests.support import assert_same_rows, create_df, physical_plan, collect_rows

# Synthetic values that exercise CSV edge cases.
EDGE_CASE_TEXTS = [
    *(None, "", " ", " a ", "NULL", "\\N", "007", "#a", "long " * 5000),
    *('"', '""', "\\", 'a\\"', ",", "\r", "a\r\nb", "\n", "\t"),
    *("\x00", "\ufeffa", "é😀", "\u2028"),
    *("(none)", "a/b", "a_b", "..", "x=1", "%20"),
]


def test_source_error_reports_missing_table(spark, tmp_path):
    with pytest.raises(SourceError, match="table visits cannot be read"):
        Site.from_folder(spark, str(tmp_path)).open("visits", "services")


def test_source_error_reports_missing_column_and_type_mismatch(spark, tmp_path):
    pq.write_table(
        pa.table({"service_id": ["1"], "group_code": ["MED"]}),
        tmp_path / "services.parquet",
    )
    with pytest.raises(
        SourceError,
        match="services: .*service_id is string, not bigint; .*subgroup_code is missing",
    ):
        Site.from_folder(spark, str(tmp_path)).open("services")


def test_extra_columns_and_column_order_are_ignored(spark, tmp_path):
    pq.write_table(
        pa.table({"name": ["L1"], "floor": [2], "location_id": [1]}),
        tmp_path / "locations.parquet",
    )
    assert collect_rows(Site.from_folder(spark, str(tmp_path))["locations"]) == [
        (1, "L1")
    ]


def test_reads_tables_from_catalog(spark):
    create_df(spark, "location_id bigint", [(4,)]).createOrReplaceGlobalTempView(
        "audited_clinics"
    )
    assert collect_rows(
        Site.from_catalog(spark, "global_temp").lookup("audited_clinics")
    ) == [(4,)]


@pytest.mark.parametrize(
    "limit, join",
    [(tables.BROADCAST_BYTES, "BroadcastHashJoin"), (10, "SortMergeJoin")],
)
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, settings, monkeypatch, untidy, limit, join
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tables, "BROADCAST_BYTES", limit)
    site = Site.from_folder(spark, untidy)
    assert join in physical_plan(
        site["visits"].join(site.lookup("services"), "service_id")
    )


def test_policy_file_in_site_directory_is_applied(spark, tmp_path):
    records = Records()
    records.document(
        records.visit(1, "2015-03-01 09:00", type_code="Day case"),
        document_name="Intake",
        score="3",
    )
    records.visit(1, "2015-03-08 09:00", type_code="Day case")
    records.visit(1, "2015-03-09 09:00", type_code="Day case")
    records.visit(1, "2015-03-02 09:00")
    policy = {"visit_type": "Day case", "clinic_record": "Intake", "lookback_days": 7}
    (tmp_path / "policy.json").write_text(json.dumps(policy))
    coverage_df = (
        visit_lookback(spark, records.write(tmp_path))
        .orderBy("admit_ts")
        .select("covered")
    )
    assert collect_rows(coverage_df) == [(1,), (1,), (0,)]


@pytest.mark.parametrize(
    "text",
    ['{"lookback_days": 0}', '{"specialty_rules": [{"label": "Any"}]}', '{"days": 30}'],
)
def test_invalid_policy_is_rejected(text):
    with pytest.raises((TypeError, ValueError)):
        Policy.from_json(text)


def test_materialize_writes_to_checkpoint_directory(spark):
    [file_path] = materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_directory(master):
    stub_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(stub_spark)


def test_local_session_creates_temporary_checkpoint_directory_once():
    dirs = [None]
    stub_context = SimpleNamespace(
        master="local[8]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    stub_spark = SimpleNamespace(conf={}, sparkContext=stub_context)
    assert Path(checkpoint_folder(stub_spark)).is_dir()
    assert dirs == [None, checkpoint_folder(stub_spark)]


def test_temporary_result_is_deleted_on_context_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with held(spark.range(3), "briefly") as df:
        assert df.count() == 3 and list(checkpoint_dir.glob("briefly-*"))
    assert not list(checkpoint_dir.glob("briefly-*"))


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_csv_round_trip_is_lossless(spark, tmp_path):
    schema = "clinic string, text string, number int"
    rows = [(text, text, None) for text in EDGE_CASE_TEXTS]
    write_csv(
        create_df(spark, schema, rows), str(tmp_path), split_by="clinic", prefix="for"
    )
    assert_same_rows(collect_rows(read_csv(spark, str(tmp_path), schema)), rows)

    partition_dirs = list(tmp_path.glob("for=*"))
    assert len(partition_dirs) == len(rows)
    stdlib_rows = []
    for path in (
        path for partition_dir in partition_dirs for path in partition_dir.glob("*.csv")
    ):
        with path.open(encoding="utf-8", newline="") as file:
            stdlib_rows += [(row["text"],) for row in csv.DictReader(file)]
    assert_same_rows(stdlib_rows, [(text or "",) for text in EDGE_CASE_TEXTS])
