"""Tests that the curated and bucketed layouts match the raw extracts while scanning and shuffling less data."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from caregauge import Period, Site, SourceError
from caregauge.audit.answers import get_all_answers
from caregauge.audit.base import AuditBase
from caregauge.audit.cohort import (
    filter_eligible_visits,
    visit_cohort,
    prefilter_site_by_periods,
)
from caregauge.definitions import definition
from caregauge.history.summary import visit_summary
from caregauge.period import DEFAULT_PERIOD, DEFAULT_RUN_DATE
from caregauge.plans import curation, queries
from caregauge.plans.definitions import LAST_WEEKS_REPORT
from caregauge.problems.queries import visit_problems
from caregauge.questionnaire import ITEMS
from caregauge.sources import spellings
from caregauge.sources.buckets import load_into_catalog
from caregauge.sources.editions import current_snapshot
from caregauge.sources.schemas import PARENTS, TABLES
from caregauge.sources.tallies import RowCounter
from caregauge.streaming.queries import stream_daily_visits
from tests.records import Records, write_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    database,
    physical_plan,
    collect_rows,
    count_scanned_rows,
)

INCREMENTAL_TABLES = ("visits", *PARENTS)
WEEK = Period.week_before(DEFAULT_RUN_DATE)


def curate(spark, source: str, folder: Path, ranges: int | None = None) -> str:
    curation.load_curated(Site.from_folder(spark, source), str(folder), ranges)
    return current_snapshot(spark, str(folder))


@pytest.fixture(scope="module")
def load(spark, untidy, tmp_path_factory):
    return curate(spark, untidy, tmp_path_factory.mktemp("curated"), ranges=30)


@pytest.fixture(scope="module")
def bucketed(spark, untidy):
    return load_into_catalog(Site.from_folder(spark, untidy), "bucketed", buckets=4)


@pytest.fixture(scope="module")
def crowded(spark, untidy):
    return load_into_catalog(
        Site.from_folder(spark, untidy), "crowded", buckets=2, most_rows_per_visit=15
    )


class TestCuratedLoad:
    def test_matches_raw_results_and_has_nothing_left_to_quarantine(
        self, spark, untidy, load
    ):
        assert_matches_sql(
            visit_problems(spark, load), definition("visit_problems"), untidy
        )
        outcomes = database(load).sql(definition("curated_source_load")).fetchall()
        assert {row[1] for row in outcomes if row[2]} == {"loaded"}

    def test_files_contain_only_declared_columns(self, load):
        for name in INCREMENTAL_TABLES:
            assert pq.read_schema(
                next(Path(load, f"{name}.parquet").rglob("part-*"))
            ).names == list(TABLES[name])

    @pytest.mark.parametrize(
        "period",
        [WEEK, Period(date(2015, 8, 15), date(2015, 12, 31)), Period(None, None)],
    )
    def test_data_skipping_preserves_rows_at_period_boundaries(
        self, spark, load, period
    ):
        site = Site.from_folder(spark, load)
        unclustered = site.with_tables(
            **{name: site[name] for name in INCREMENTAL_TABLES}
        )
        pruned, full_scan = (
            AuditBase.of(source, period) for source in (site, unclustered)
        )
        assert_same_rows(collect_rows(pruned.cohort), collect_rows(full_scan.cohort))
        assert_same_rows(collect_rows(pruned.answers), collect_rows(full_scan.answers))

    def test_can_be_streamed(self, spark, load):
        assert_matches_sql(
            stream_daily_visits(spark, load), definition("daily_visits"), load
        )

    def test_weekly_audit_scans_small_fraction_of_each_table(
        self, spark, sample, tmp_path
    ):
        snapshot = curate(spark, sample, tmp_path)
        site = Site.from_folder(spark, snapshot)
        row_counts = {
            name: database(snapshot)
            .sql(f"SELECT count(*) FROM {name}")
            .fetchall()[0][0]
            for name in INCREMENTAL_TABLES
        }
        assert (
            count_scanned_rows(visit_cohort(site, WEEK), "visits")
            < row_counts["visits"] / 7
        )
        for name in INCREMENTAL_TABLES:
            assert (
                count_scanned_rows(prefilter_site_by_periods(site, WEEK)[name])
                < row_counts[name] * 0.3
            )
        assert (
            assert_matches_sql(
                queries.audit_last_week(spark, snapshot), LAST_WEEKS_REPORT, snapshot
            )
            > 0
        )

    def test_each_source_is_scanned_once(self, spark, tmp_path):
        records = Records()
        records.document(records.visit(1), score=["3", "3"], comment="tired")
        site = Site.from_folder(spark, records.write(tmp_path / "site"))
        scanned_rows = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                scanned_rows.add(batch.num_rows)
                yield batch

        instrumented_site = site.with_tables(
            **{
                name: site[name].mapInArrow(count_rows, site[name].schema)
                for name in INCREMENTAL_TABLES
            }
        )
        counts_df = curation.load_curated(instrumented_site, str(tmp_path))
        assert (
            scanned_rows.value == sum(row.row_count for row in counts_df.collect()) == 7
        )

    @pytest.mark.parametrize("step", ["_every_copy", "write_folders"])
    def test_row_count_mismatch_aborts_load(self, spark, tmp_path, monkeypatch, step):
        records = Records()
        records.document(records.visit(1), score=["3", "4"])
        original_step = getattr(curation, step)

        def drop_row(df):
            return df.filter("value <> '4'") if "value" in df.columns else df

        def drop_row_after_count(*args):
            original_step(*args[:-1], lambda df: drop_row(args[-1](df)))

        faulty_steps = {
            "_every_copy": lambda df: drop_row(original_step(df)),
            "write_folders": drop_row_after_count,
        }
        monkeypatch.setattr(curation, step, faulty_steps[step])
        with pytest.raises(SourceError, match="list_values.*don't add up"):
            curate(spark, records.write(tmp_path / "site"), tmp_path / "curated")
        assert not list((tmp_path / "curated").iterdir())


def test_row_counter_returns_zero_for_empty_relation(spark):
    counter = RowCounter(rows="true")
    assert (
        counter.of(spark.range(9).filter("id > 9")).groupBy("id").count().collect()
        == []
    )
    assert counter["rows"] == 0


class TestBucketedCatalog:
    @pytest.fixture(autouse=True)
    def without_broadcasts(self, settings):
        settings(
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.maxMetadataStringLength": "1000",
            }
        )

    def test_answers_are_joined_without_shuffle(self, bucketed):
        audit_answers = [
            AuditBase.of(bucketed, period).answers for period in (DEFAULT_PERIOD, WEEK)
        ]
        for plan in map(
            physical_plan,
            [*audit_answers, get_all_answers(bucketed, ITEMS), visit_summary(bucketed)],
        ):
            assert "SortMergeJoin" in plan and not re.search(r"\bExchange", plan)
        assert "GreaterThanOrEqual(admitted_until,2015-08-10)" in physical_plan(
            audit_answers[1]
        )

    @pytest.mark.parametrize("layout", ["bucketed", "crowded"])
    def test_results_match_raw_tables(self, spark, untidy, request, layout):
        assert_matches_sql(
            visit_summary(request.getfixturevalue(layout)),
            definition("visit_summary"),
            untidy,
        )
        assert_matches_sql(
            queries.audit_report(spark, f"catalog:{layout}"),
            definition("audit_report"),
            untidy,
        )

    def test_preserves_all_rows_and_excludes_skewed_visits_from_buckets(
        self, spark, untidy, crowded
    ):
        for name in INCREMENTAL_TABLES:
            assert_matches_sql(crowded[name], f"FROM {name}", untidy)
        skewed_visits_df = spark.table("crowded.crowded_visits")
        assert skewed_visits_df.count() > 50
        assert (
            spark.table("crowded.list_values_by_visit")
            .join(skewed_visits_df, "visit_id")
            .isEmpty()
        )

    def test_does_not_overwrite_loaded_database(self, bucketed):
        with pytest.raises(FileExistsError, match="visits"):
            load_into_catalog(bucketed, "bucketed", buckets=4)


class TestSpellings:
    def test_pushed_down_as_in_filters(self, spark, settings, untidy):
        settings({"spark.sql.maxMetadataStringLength": "1000"})
        pushed_filters = " ".join(
            re.findall(
                "PushedFilters.*",
                physical_plan(visit_summary(Site.from_folder(spark, untidy))),
            )
        )
        assert "In(type_code, [OUTPATIENT ,Outpatient])" in pushed_filters
        assert (
            "In(document_name, [ONCOLOGY CLINIC RECORD  ,Oncology Clinic Record])"
            in pushed_filters
        )

    def test_pushdown_skips_parquet_data_and_picks_up_new_files(
        self, spark, tmp_path, monkeypatch
    ):
        records = Records()
        for _ in range(50):
            records.visit(1, type_code="Inpatient")
        folder = records.write(tmp_path)
        assert filter_eligible_visits(Site.from_folder(spark, folder)).count() == 0
        for part, spelling in enumerate(["Outpatient", "outPATIENT  "], 1):
            write_rows([records.visit(1, type_code=spelling)], "visits", folder, part)
            visits_df = filter_eligible_visits(Site.from_folder(spark, folder))
            assert visits_df.count() == count_scanned_rows(visits_df, "visits") == part

        cache_size = len(spellings._spelling_cache)
        monkeypatch.setattr(spellings, "MOST_SPELLINGS", 1)
        full_scan_df = filter_eligible_visits(Site.from_folder(spark, folder))
        assert (
            full_scan_df.count(),
            count_scanned_rows(full_scan_df, "visits"),
            len(spellings._spelling_cache),
        ) == (2, 52, cache_size)
