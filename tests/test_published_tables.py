"""Test jobs that publish multiple tables: their output and their state after an interruption."""

import hmac
from datetime import date

import pytest

from caregauge import Site
from caregauge.compliance import queries as compliance
from caregauge.definitions import definition
from caregauge.history import progress
from caregauge.identity.record_history import RecordHistory
from caregauge.period import DEFAULT_AS_OF, DEFAULT_PERIOD
from caregauge.plans import marts, queries, research
from caregauge.sources.editions import current_snapshot
from tests.records import Records, at
from tests.support import assert_matches_sql, collect_rows


def stop(*_):
    raise InterruptedError


def assert_tables_match_definitions(
    spark, output_dir: str, table_names, source_dir: str
) -> None:
    for name in table_names:
        assert_matches_sql(
            spark.read.parquet(f"{current_snapshot(spark, output_dir)}/{name}"),
            definition(name),
            source_dir,
        )


def test_published_scorecards_match_sql_definitions(spark, untidy, tmp_path):
    tables = marts.refresh_scorecards(
        Site.from_folder(spark, untidy), DEFAULT_PERIOD, str(tmp_path)
    )
    assert_tables_match_definitions(
        spark, f"{tmp_path}/{DEFAULT_PERIOD}", tables, untidy
    )


def test_interrupted_refresh_preserves_published_histories(
    spark, untidy, empty, tmp_path, monkeypatch
):
    tables = marts.refresh_histories(
        Site.from_folder(spark, untidy), DEFAULT_AS_OF, str(tmp_path)
    )
    monkeypatch.setattr(progress, "band_transitions", stop)
    with pytest.raises(InterruptedError):
        marts.refresh_histories(
            Site.from_folder(spark, empty), date(2020, 1, 1), str(tmp_path)
        )
    assert len(tables) == 15
    assert_tables_match_definitions(spark, str(tmp_path), tables, untidy)


@pytest.mark.parametrize("secret", [None, queries.DEMO_SECRET, ""])
def test_persisted_release_rejects_missing_or_demo_secret(
    spark, untidy, tmp_path, secret
):
    with pytest.raises(ValueError, match="secret"):
        queries.research_extract(spark, untidy, secret, str(tmp_path))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("secret", ["made-up sécret", "made up and long " * 9])
def test_release_subject_key_is_hmac_of_patient_id(spark, tmp_path, secret):
    records = Records()
    records.visit(-7, "2015-03-12 00:00")
    records.document(
        records.visit(-7, "2015-03-10 23:59"),
        score="4",
        physical=["sleep", "pain"],
        family=[None],
    )
    release_df = research.release_histories(
        Site.from_folder(spark, records.write(tmp_path / "site")), secret, str(tmp_path)
    )
    subject_key = hmac.digest(secret.encode(), b"-7", "sha256").hex()
    assert sorted(collect_rows(release_df)) == [
        (subject_key, 1, 0, "FollowUp", 4, 0, 0, "pain|sleep", "family|physical"),
        (subject_key, 2, 2, "FollowUp", None, 0, 0, "", ""),
    ]
    assert collect_rows(
        spark.read.parquet(f"{current_snapshot(spark, str(tmp_path))}/subjects")
    ) == [(subject_key, -7)]


def test_interrupted_release_preserves_previous_release_and_subjects(
    spark, tmp_path, monkeypatch
):
    records = Records()
    output_dir = str(tmp_path / "research")
    original_write_table = research.write_table
    records.visit(7, "2015-03-12 00:00")
    site = Site.from_folder(spark, records.write(tmp_path / "site"))
    # Both secrets are dummy test values.
    research.release_histories(site, "first secret", output_dir)

    def write_subjects_or_fail(df, target):
        return (
            original_write_table(df, target) if target.endswith("subjects") else stop()
        )

    monkeypatch.setattr(research, "write_table", write_subjects_or_fail)
    with pytest.raises(InterruptedError):
        research.release_histories(site, "second secret", output_dir)
    for table in ("release", "subjects"):
        keys_df = spark.read.parquet(
            f"{current_snapshot(spark, output_dir)}/{table}"
        ).select("subject_key")
        assert collect_rows(keys_df) == [
            (hmac.digest(b"first secret", b"7", "sha256").hex(),)
        ]


def test_late_arriving_visit_removes_version_and_interrupted_merge_recovers(
    spark, tmp_path, monkeypatch
):
    records = Records()
    records.visit(1, "2015-02-01", mrn=None)
    records.visit(1, "2015-03-01", patient_name="PATIENT 1 ")
    records.visit(1, "2015-01-01")
    visits_df = Site.from_folder(spark, records.write(tmp_path / "site"))["visits"]
    history = RecordHistory(spark, str(tmp_path))
    history.merge(visits_df.filter("month(admit_ts) > 1"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(history.versions, "commit", stop)
        history.merge(visits_df)
    assert sorted(collect_rows(history.read().select("version", "mrn"))) == [
        (1, None),
        (2, "M1"),
    ]
    for _ in range(2):
        history.merge(visits_df)
        assert collect_rows(history.read()) == [
            (1, 1, "M1", "Patient 1", 1001, at("2015-01-01"), None, 3)
        ]


def test_filtering_out_scored_visit_changes_flags_on_patients_other_visit(
    spark, tmp_path
):
    records = Records()
    records.visit(1, "2015-01-10 09:00", visit_number="A")
    records.document(
        records.visit(1, "2015-09-10 09:00", visit_number="r-1"), score="3"
    )
    compliance.audit_filter_impact(
        spark, records.write(tmp_path / "site"), output=str(tmp_path)
    )
    affected_df = spark.read.parquet(f"{tmp_path}/filtered_visits").filter(
        "filter_name = 'visit_prefix'"
    )
    flags_df = affected_df.select(
        "visit_number",
        "screened_before",
        "screened_after",
        "completed_before",
        "completed_after",
    )
    assert sorted(collect_rows(flags_df)) == [
        ("A", 1, 0, 1, 0),
        ("r-1", 1, None, 1, None),
    ]
