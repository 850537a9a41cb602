from pathlib import Path

import pytest

from caregauge.cli import build_parser, discover_commands, main
from caregauge.sources.editions import current_snapshot
from tests.records import Records


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("caregauge.cli.start_session", lambda name: spark)


def test_writes_audit_to_requested_paths(spark, tmp_path, capsys):
    records = Records()
    records.visit(1, "2020-03-10 09:00")
    records.visit(1, "2020-04-10 09:00")
    path_args = [
        "--data",
        records.write(tmp_path / "site"),
        "--output",
        str(tmp_path),
        "--save",
        str(tmp_path),
    ]
    assert (
        main(
            ["audit_report", *path_args, "--start", "2020-03-01", "--end", "2020-03-31"]
        )
        == 0
    )
    assert capsys.readouterr().out == "audit_report: 1 rows\n"
    assert (
        len(
            spark.read.parquet(
                f"{current_snapshot(spark, f'{tmp_path}/audit')}/report"
            ).columns
        )
        == 71
    )
    assert spark.read.parquet(str(tmp_path / "results/audit_report")).count() == 1


def test_commands_read_loaded_catalog_and_apply_its_policy(tmp_path, capsys):
    records = Records()
    records.visit(1, care_level_code="LabOnly")
    records.visit(2)
    data_dir = records.write(tmp_path)
    (tmp_path / "policy.json").write_text(
        '{"cohort_filter": {"kept_care_levels": ["labonly"]}}'
    )
    assert (
        main(
            [
                "load_catalog",
                "--data",
                data_dir,
                "--database",
                "loaded_by_command",
                "--buckets",
                "2",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "visit_cohort",
                "--data",
                "catalog:loaded_by_command",
                "--start",
                "2015-03-01",
                "--end",
                "2015-03-31",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out == "visit_cohort: 1 rows\n"


def test_missing_table_is_reported_without_a_traceback(tmp_path, capsys):
    assert main(["identifier_conflicts", "--data", str(tmp_path)]) == 1
    assert "caregauge: table visits cannot be read" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command",
    [
        ["visit_cohort"],
        ["patients_due"],
        ["audit_monthly_backfill", "--output", "o"],
        ["research_extract", "--output", "o"],
    ],
)
def test_date_and_secret_arguments_are_required(command):
    with pytest.raises(SystemExit):
        build_parser().parse_args([*command, "--data", "site"])


def test_weekly_run_date_is_optional():
    assert (
        build_parser()
        .parse_args(["audit_last_week", "--data", "site", "--output", "out"])
        .run_date
        is None
    )


def test_readme_lists_every_command():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [name for name in discover_commands() if f"`{name}`" not in readme] == []
