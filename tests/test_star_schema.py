"""Test incremental, out-of-order, repeated and failed loads of the dashboard star schema."""

from datetime import date

import pytest

from caregauge import Site
from caregauge.plans import star_schema
from caregauge.plans.star_schema import (
    DIMENSIONS,
    IntegrityError,
    ScreeningMart,
    check_keys,
)
from tests.records import Records
from tests.support import create_df, collect_rows

MARCH = date(2015, 3, 1)


def collect_surrogate_keys(mart: ScreeningMart) -> set[tuple]:
    tables = mart.tables()
    key_dfs = {
        name: tables[name].select(key, *natural_key)
        for name, (key, natural_key, _) in DIMENSIONS.items()
    }
    return {(name, *row) for name, df in key_dfs.items() for row in collect_rows(df)}


def test_failed_backfill_leaves_mart_unchanged_and_retry_succeeds(
    spark, tmp_path, monkeypatch
):
    records = Records()
    january_visit = records.visit(
        1,
        "2015-01-05 09:00",
        mrn="OLD",
        provider_name="",
        service_id=None,
        location_id=7,
    )
    march_visit = records.visit(1, "2015-03-10 09:00", mrn="NEW", provider_name=None)
    records.document(march_visit, score="6", physical=["pain", "sleep", "PAIN"])
    for _ in range(4):
        records.visit(2, admit_ts=None)
    site = Site.from_folder(spark, records.write(tmp_path / "site"))
    mart = ScreeningMart(spark, str(tmp_path))

    def build_march_row(version: int) -> tuple:
        dimension_values = (
            date(2015, 3, 10),
            1,
            "Clinic A",
            None,
            " - Medical Oncology",
        )
        return (
            march_visit["visit_id"],
            *dimension_values,
            1,
            version,
            "NEW",
            "NEW",
            6,
            0,
            0,
            2,
        )

    mart.load(site, first_day=MARCH)
    initial_keys = collect_surrogate_keys(mart)
    original_members = star_schema._members
    with monkeypatch.context() as patch, pytest.raises(
        IntegrityError, match="1 of date_key, 1 of location_key"
    ):
        patch.setattr(
            star_schema,
            "_members",
            lambda site, visits_df: original_members(site, visits_df.limit(0)),
        )
        mart.load(site, last_day=MARCH)
    assert collect_rows(mart.visits()) == [build_march_row(version=1)]

    mart.load(site)
    january_row = (
        january_visit["visit_id"],
        date(2015, 1, 5),
        7,
        None,
        "",
        None,
        1,
        1,
        "OLD",
        "NEW",
        None,
        0,
        0,
        0,
    )
    assert sorted(collect_rows(mart.visits())) == [
        january_row,
        build_march_row(version=2),
    ]
    final_keys = collect_surrogate_keys(mart)
    assert (
        mart.loads() == 2
        and initial_keys < final_keys
        and len(final_keys - initial_keys) == 5
    )
    assert not list(tmp_path.glob("problem_facts/0000000001-changes/*/part-*"))


def test_check_keys_rejects_duplicate_dimension_key_and_null_foreign_key(spark):
    facts_df = create_df(
        spark, "date_key string, provider_key string", [("d", "p"), ("d", None)]
    )
    dimensions = {
        "dates": create_df(spark, "date_key string", [("d",), ("d",)]),
        "providers": create_df(spark, "provider_key string", [("p",), ("unused",)]),
    }
    with pytest.raises(IntegrityError, match=": 1 of date_key, 1 of provider_key$"):
        check_keys([facts_df], dimensions)
