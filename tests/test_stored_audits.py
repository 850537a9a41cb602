"""Tests for rerunning, interrupting and resuming audits that persist their results."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from caregauge import Period, Policy, Site
from caregauge.audit.base import AuditBase
from caregauge.audit.layout import HEADINGS, to_compact_report
from caregauge.definitions import definition
from caregauge.period import DEFAULT_PERIOD
from caregauge.plans import publish
from caregauge.plans.late_charting import StoredAudit
from caregauge.plans.publish import (
    ReportArchive,
    backfill_months,
    export_audit,
    run_audit,
    run_weekly,
)
from caregauge.plans.stages import STAGES, StagedAudit
from caregauge.sources.editions import (
    ConcurrentWriteError,
    current_snapshot,
    next_edition,
    superseded_snapshots,
)
from tests.records import Records, write_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    assert_only_needed_files_remain,
    collect_rows,
)

MARCH = date(2015, 3, 1)
APRIL = date(2015, 4, 1)
MAY = date(2015, 5, 1)


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    records = Records()
    records.document(records.visit(1, "2015-03-10 09:00"), score="7")
    records.visit(1, "2015-04-01 00:00", location_id=2)
    records.visit(2, "2015-04-15 09:00")
    records.visit(3, f"{date.today() - timedelta(days=3)} 09:00")
    return Site.from_folder(spark, records.write(tmp_path_factory.mktemp("site")))


def list_data_files(folder: Path | str) -> set[Path]:
    """List part files recursively. Spark names them uniquely per write, so unchanged names mean no rewrite."""
    return set(Path(folder).rglob("part-*"))


def test_rerun_replaces_report_and_preserves_unrelated_files(spark, site, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    assert run_audit(site, MARCH, MAY, str(tmp_path)).count() == 3
    assert run_audit(site, MARCH, None, str(tmp_path)).count() == 0
    report_df = spark.read.parquet(f"{current_snapshot(spark, str(tmp_path))}/report")
    assert report_df.columns == list(HEADINGS.values()) and report_df.isEmpty()
    assert (tmp_path / "notes.txt").exists()


def test_interrupted_or_conflicting_rerun_preserves_previous_report(
    spark, site, tmp_path, monkeypatch
):
    previous_df = run_audit(site, MARCH, MAY, str(tmp_path))
    write_table = publish.write_table
    previous_files = list_data_files(tmp_path)
    previous_snapshot = current_snapshot(spark, str(tmp_path))

    def write_then_interrupt(df, folder):
        write_table(df, folder)
        raise InterruptedError

    def write_with_concurrent_publish(df, folder):
        if folder.endswith("report"):
            with next_edition(spark, str(tmp_path)):
                pass
        return write_table(df, folder)

    monkeypatch.setattr(publish, "write_table", write_then_interrupt)
    with pytest.raises(InterruptedError):
        run_audit(site, MARCH, None, str(tmp_path))
    assert (
        current_snapshot(spark, str(tmp_path)) == previous_snapshot
        and previous_df.count() == 3
    )
    monkeypatch.setattr(publish, "write_table", write_with_concurrent_publish)
    with pytest.raises(ConcurrentWriteError):
        run_audit(site, MARCH, None, str(tmp_path))
    assert list_data_files(tmp_path) == previous_files


def test_audit_base_rejects_periods_with_same_start_date(site):
    with pytest.raises(ValueError, match="different days"):
        AuditBase.of(site, Period(MARCH, APRIL), Period(MARCH, MAY))


def test_export_overwrites_all_clinic_partitions(spark, site, settings, tmp_path):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    export_audit(site, Period(MARCH, MAY), str(tmp_path))
    assert {path.parent.name for path in list_data_files(tmp_path)} == {
        "clinic=Clinic A",
        "clinic=Clinic B",
    }
    assert (
        export_audit(site, Period(MARCH, date(2015, 3, 15)), str(tmp_path)).count() == 1
    )
    [exported_file] = list_data_files(current_snapshot(spark, str(tmp_path)))
    assert exported_file.read_text(encoding="utf-8").splitlines()[0].split(",") == list(
        HEADINGS.values()
    )
    [previous_snapshot] = superseded_snapshots(spark, str(tmp_path))
    assert list_data_files(tmp_path) - list_data_files(previous_snapshot) == {
        exported_file
    }


def test_interrupted_export_preserves_previous_files(site, tmp_path, monkeypatch):
    previous_df = export_audit(site, Period(MARCH, MAY), str(tmp_path))
    write_csv = publish.write_csv
    previous_files = list_data_files(tmp_path)

    def write_then_interrupt(*args, **kwargs):
        write_csv(*args, **kwargs)
        raise InterruptedError

    monkeypatch.setattr(publish, "write_csv", write_then_interrupt)
    with pytest.raises(InterruptedError):
        export_audit(site, Period(MARCH, APRIL), str(tmp_path))
    assert list_data_files(tmp_path) == previous_files and previous_df.count() == 3


def test_backfill_skips_completed_months_and_recomputes_incomplete_ones(
    spark, site, tmp_path
):
    def count_visits_by_month(reports_df):
        return dict(collect_rows(reports_df.groupBy("report_month").count()))

    archive = ReportArchive(spark, str(tmp_path), "report_month")
    assert count_visits_by_month(backfill_months(site, MARCH, MAY, str(tmp_path))) == {
        MARCH: 2,
        APRIL: 2,
    }
    march_files = list_data_files(archive.path(MARCH))
    may_files = list_data_files(archive.path(MAY))

    Path(archive.path(APRIL), "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="2015-04-01"):
        archive.read(MARCH, APRIL)
    filtered_site = site.with_tables(visits=site["visits"].filter("patient_id = 2"))
    assert count_visits_by_month(
        backfill_months(filtered_site, MARCH, MAY, str(tmp_path))
    ) == {MARCH: 2, APRIL: 1}
    assert (
        list_data_files(archive.path(MARCH)),
        list_data_files(archive.path(MAY)),
    ) == (march_files, may_files)

    backfill_months(filtered_site, MARCH, MARCH, str(tmp_path), rerun=True)
    assert count_visits_by_month(archive.read(MARCH, APRIL, MAY)) == {APRIL: 1}


def test_weekly_rerun_does_not_duplicate_history(spark, site, tmp_path):
    assert collect_rows(run_weekly(site, str(tmp_path)).select("MedRecNum")) == [
        ("M3",)
    ]
    for _ in range(2):
        run_weekly(site, str(tmp_path), APRIL)
    history_df = spark.read.parquet(str(tmp_path)).orderBy("run_date")
    assert collect_rows(history_df.select("MedRecNum", "StressLvlCNT")) == [
        ("M1", 1),
        ("M3", None),
    ]


@pytest.fixture(scope="module")
def audit(spark, untidy, tmp_path_factory):
    staged = StagedAudit(
        Site.from_folder(spark, untidy),
        DEFAULT_PERIOD,
        str(tmp_path_factory.mktemp("stages")),
    )
    staged.run()
    return staged


class TestStages:
    @pytest.mark.parametrize("stage", STAGES)
    def test_stage_matches_sql_definition(self, audit, untidy, stage):
        assert_matches_sql(audit.table(stage), definition(stage), untidy)

    def test_stages_can_be_queried_by_name(self, spark, audit):
        audit.create_views()
        assert (
            spark.sql("SELECT count(*) FROM first_screen").first()[0]
            == audit.table("first_screen").count()
        )

    def test_stages_are_not_reused_across_periods(self, audit):
        other_audit = StagedAudit(
            audit.site, Period(MARCH, MAY), str(Path(audit.folder).parent)
        )
        assert other_audit.unfinished() == list(STAGES)
        with pytest.raises(FileNotFoundError, match="stress_scores"):
            other_audit.run_stage("period_screen_count")

    @pytest.mark.parametrize(
        "change, stale",
        [
            ({}, set()),
            ({"multispecialty_clinic": "Clinic A"}, {"audit_report"}),
            (
                {"lookback_days": 30},
                {"lookback_screen_count", "visit_screening", "audit_report"},
            ),
            (
                {"clinic_record": "Intake"},
                STAGES.keys()
                - {"visit_cohort", "physical_problems", "screening_comments"},
            ),
            ({"cancelled_status": "X"}, set(STAGES)),
        ],
    )
    def test_policy_change_invalidates_only_dependent_stages(
        self, spark, audit, untidy, change, stale
    ):
        site = Site.from_folder(spark, untidy, Policy(**change))
        assert (
            set(
                StagedAudit(
                    site, DEFAULT_PERIOD, str(Path(audit.folder).parent)
                ).unfinished()
            )
            == stale
        )

    def test_downstream_stages_rerun_and_resume_without_source_tables(
        self, spark, audit, untidy, tmp_path
    ):
        upstream_files = list_data_files(f"{audit.folder}/stress_scores")
        resumed = StagedAudit(
            Site.from_folder(spark, str(tmp_path)),
            DEFAULT_PERIOD,
            str(Path(audit.folder).parent),
        )
        resumed.run_stage("first_screen")
        Path(audit.folder, "period_screen_count", "_SUCCESS").unlink()
        assert resumed.unfinished() == [
            "period_screen_count",
            "visit_screening",
            "audit_report",
        ]

        resumed.run()
        assert resumed.unfinished() == []
        assert list_data_files(f"{audit.folder}/stress_scores") == upstream_files
        assert_matches_sql(
            resumed.table("audit_report"), definition("audit_report"), untidy
        )


def test_source_change_reruns_only_dependent_stages(spark, tmp_path):
    records = Records()
    records.document(records.visit(1), score="5", comment="tired")
    source = records.write(tmp_path / "site")

    def open_audit() -> StagedAudit:
        return StagedAudit(
            Site.from_folder(spark, source), DEFAULT_PERIOD, str(tmp_path / "stages")
        )

    open_audit().run()
    previous_files = list_data_files(tmp_path / "stages")
    write_rows(
        [records.rows["text_observations"][0] | {"value_text": "tried"}],
        "text_observations",
        source,
    )
    audit = open_audit()
    assert audit.reasons_to_run() == {
        "screening_comments": "table text_observations changed",
        "visit_screening": "follows screening_comments",
        "audit_report": "follows visit_screening",
    }
    audit.run()
    rerun_stages = {
        path.parent.name
        for path in list_data_files(tmp_path / "stages") - previous_files
    }
    assert (
        rerun_stages == {"screening_comments", "visit_screening", "audit_report"}
        and open_audit().unfinished() == []
    )
    assert collect_rows(audit.table("audit_report").select("comment_text")) == [
        ("tried",)
    ]


def test_merges_are_incremental_atomic_and_idempotent(
    spark, untidy, tmp_path, monkeypatch
):
    site = Site.from_folder(spark, untidy)
    docs_df = site["clinical_documents"].selectExpr(
        "*", "pmod(hash(document_id), 12) AS delivery"
    )
    audit = StoredAudit(spark, DEFAULT_PERIOD, str(tmp_path))
    audit.report.compact_after = audit.answers.compact_after = 2
    audit.create(site.with_tables(clinical_documents=docs_df.filter("delivery < 10")))
    initial_rows = {row[:-1] for row in collect_rows(audit.read())}
    audit.merge(
        site.with_tables(clinical_documents=docs_df.filter("delivery < 11")),
        docs_df.filter("delivery = 10"),
    )
    merged_rows = collect_rows(audit.read())

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(audit.report, "commit", interrupt)
        audit.merge(site, docs_df.filter("delivery = 11"))
    assert_same_rows(collect_rows(audit.read()), merged_rows)

    for _ in range(2):
        audit.merge(site, docs_df.filter("delivery = 11"))
        assert_matches_sql(
            to_compact_report(audit.read().drop("revised")),
            definition("audit_report"),
            untidy,
        )
        assert all(
            revised == (tuple(row) not in initial_rows)
            for *row, revised in collect_rows(audit.read())
        )

    retained_dfs = [
        table.read(before)
        for table in (audit.report, audit.answers)
        for before in (None, 3)
    ]
    assert_only_needed_files_remain(
        audit.folder, audit.superseded(), [*retained_dfs, audit.report.read(before=1)]
    )


def test_merge_writes_only_visits_affected_by_new_documents(spark, tmp_path):
    records = Records()
    scored = records.visit(1)
    same_patient = records.visit(1, "2015-08-01 09:00", visit_number="SHARED")
    same_visit_number = records.visit(2, visit_number="SHARED")
    commented = records.visit(3)
    records.visit(2, "2015-08-01 09:00")
    records.visit(3, "2015-08-01 09:00")
    records.document(scored, score="5")
    records.document(commented, comment="tired")
    site = Site.from_folder(spark, records.write(tmp_path / "site"))

    audit = StoredAudit(spark, DEFAULT_PERIOD, str(tmp_path / "audit"))
    audit.create(
        site.with_tables(clinical_documents=site["clinical_documents"].limit(0))
    )
    audit.merge(site, site["clinical_documents"])
    written_df = spark.read.parquet(str(max(Path(audit.report.folder).iterdir())))
    assert set(collect_rows(written_df.select("visit_id"))) == {
        (v["visit_id"],) for v in (scored, same_patient, same_visit_number, commented)
    }
    with pytest.raises(FileExistsError):
        audit.create(site)
