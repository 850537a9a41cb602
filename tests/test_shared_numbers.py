"""Test join fan-out and skew on sites where many visits share a placeholder visit number."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caregauge import Site
from caregauge.audit.base import AuditBase
from caregauge.audit.layout import to_compact_report
from caregauge.audit.report import audit_report
from caregauge.cli import discover_commands
from caregauge.definitions import definition
from caregauge.operators import products
from caregauge.period import DEFAULT_PERIOD
from caregauge.sources.storage import materialize
from tests.support import assert_matches_sql, database, collect_rows
from tests.untidy import generate_dirty_records

QUERIES = discover_commands()


@pytest.fixture(scope="module")
def crowded(sample, tmp_path_factory) -> str:
    """Copy the sample site and give about 90% of visits one visit number, so its report row count overflows bigint."""
    site_dir = Path(
        shutil.copytree(
            sample,
            tmp_path_factory.mktemp("crowded") / "site",
            copy_function=shutil.copyfile,
        )
    )
    visits = pq.read_table(site_dir / "visits.parquet")
    rows = [
        row | {"visit_number": "000000"} if row["visit_id"] % 97 < 87 else row
        for row in visits.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, visits.schema), site_dir / "visits.parquet"
    )
    return str(site_dir)


@pytest.mark.parametrize(
    "name",
    [
        "scorecard_tables",
        "missed_screen_worklist",
        "compliance_overstatement",
        "comment_review_queue",
    ],
)
def test_scorecards_and_worklists_do_not_materialize_report_rows(spark, crowded, name):
    assert QUERIES[name](spark, crowded).count() > 0


def test_fanout_reports_visit_number_whose_row_count_overflows(spark, crowded):
    cohort = (
        database(crowded)
        .sql(definition("visit_cohort"))
        .filter("visit_number = '000000'")
    )
    overflow_df = QUERIES["report_row_fanout"](spark, crowded).filter(
        "report_rows IS NULL"
    )
    assert collect_rows(overflow_df.select("visit_number", "cohort_rows")) == [
        ("000000", len(cohort.fetchall()))
    ]


def test_report_rows_for_skewed_visit_number_are_distributed_and_match_sql(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(products, "ROWS_PER_PRODUCT", 50)
    records = generate_dirty_records(seed=3)
    for n, problem in enumerate(["pain", "sleep", "nausea", "pain", None, "eating"]):
        visit = records.visit(900 + n, visit_number="000000")
        records.document(
            visit,
            score=str(n),
            physical=problem,
            comment=f"made up {n % 3}",
            declined=["No", None][n % 2],
        )
    site_dir = records.write(tmp_path)
    report_df = audit_report(
        AuditBase.of(Site.from_folder(spark, site_dir), DEFAULT_PERIOD).materialized()
    )
    report_df = materialize(
        report_df.withColumn("task", F.spark_partition_id()), "report"
    )
    assert_matches_sql(
        to_compact_report(report_df.drop("visit_id", "period", "task")),
        definition("audit_report"),
        site_dir,
    )
    rows_per_task = [
        count
        for _, count in collect_rows(
            report_df.filter("visit_number = '000000'").groupBy("task").count()
        )
    ]
    assert sum(rows_per_task) == 6 * 6 * 6 * 5 * 3 * 2 > 3 * max(rows_per_task)
