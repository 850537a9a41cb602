from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from caregauge.definitions import definition
from caregauge.estimates import queries
from caregauge.estimates.sampling import chart_review_sample
from caregauge.estimates.sketches import estimate_patient_reach
from tests.records import at
from tests.support import database, create_df, collect_rows


@pytest.fixture(params=["untidy", "large_sample"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_patient_reach_is_within_five_percent_and_reproducible_from_stored_sketches(
    spark, folder, tmp_path
):
    estimated = collect_rows(queries.approx_patient_reach(spark, folder, str(tmp_path)))
    exact = {
        row[:2]: row[2:]
        for row in database(folder).sql(definition("exact_patient_reach")).fetchall()
    }
    assert len(estimated) == len(exact)
    for location, month, visit_count, *patient_counts in estimated:
        exact_visit_count, *exact_patient_counts = exact[location, month]
        assert visit_count == exact_visit_count
        assert patient_counts == pytest.approx(exact_patient_counts, rel=0.05)
    assert set(
        collect_rows(
            estimate_patient_reach(spark.read.parquet(str(tmp_path / "reach_sketches")))
        )
    ) == set(estimated)


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, folder):
    estimated = collect_rows(queries.approx_charting_lag(spark, folder))
    exact = {
        row[:2]: np.array(row[2])
        for row in database(folder).sql(definition("exact_charting_lags")).fetchall()
    }
    assert len(estimated) == len(exact)
    for location, name, document_count, *percentiles in estimated:
        lags = exact[location, name]
        assert document_count == len(lags)
        for quantile, minutes in zip((0.5, 0.9, 0.99), percentiles):
            assert np.mean(lags < minutes) <= quantile + 0.005
            assert np.mean(lags <= minutes) >= quantile - 0.005


def test_sample_draws_up_to_ten_weighted_visits_per_stratum(spark, sample):
    visits = (
        database(sample)
        .sql(definition("visit_summary"))
        .project("visit_id, location_id, admit_ts, score")
    )
    strata = {
        id: (site, time.date().replace(day=1), score is not None)
        for id, site, time, score in visits.fetchall()
    }
    stratum_sizes = Counter(strata.values())
    sampled = collect_rows(queries.chart_review_sample(spark, sample))
    assert len({row[0] for row in sampled}) == len(sampled)
    assert all(
        strata[row[0]] == row[1:4] and stratum_sizes[row[1:4]] == row[4]
        for row in sampled
    )
    assert Counter(row[1:4] for row in sampled) == {
        stratum: min(size, 10) for stratum, size in stratum_sizes.items()
    }
    assert sum(row[5] for row in sampled) == pytest.approx(len(strata))


def test_sample_depends_on_the_seed_but_not_on_id_or_order(spark):
    visits = [
        (id, id // 40, at("2015-03-01") + timedelta(hours=id % 40), None)
        for id in range(20_000)
    ]

    def sample_visit_ids(rows, seed):
        summary_df = create_df(
            spark,
            "visit_id bigint, location_id bigint, admit_ts timestamp_ntz, score int",
            rows,
        )
        return {
            row[0] for row in collect_rows(chart_review_sample(summary_df, 10, seed))
        }

    sampled_ids = sample_visit_ids(visits, seed=1)
    assert sampled_ids == sample_visit_ids(visits[::-1], seed=1)
    assert len(sampled_ids & sample_visit_ids(visits, seed=2)) == pytest.approx(
        len(sampled_ids) / 4, rel=0.15
    )
    # Each of the 40 positions is expected to be sampled in 125 of the 500 strata (standard deviation about 10).
    position_counts = Counter(id % 40 for id in sampled_ids)
    assert all(85 <= position_counts[position] <= 165 for position in range(40))
