import pytest

from caregauge.operators.bloom import (
    BLOCK_BITS,
    MAX_BLOCKS,
    BloomFilter,
    bloom_prefilter,
)
from tests.support import create_df, collect_rows

KEYS, OTHERS = 20_000, 200_000


@pytest.mark.parametrize(
    "bits_per_key, hashes, at_most",
    [(16, 8, 0.002), (8, 6, 0.03), (4, 3, 0.17), (2, 1, 0.41)],
)
def test_false_positive_rate_matches_estimate_with_no_false_negatives(
    spark, bits_per_key, hashes, at_most
):
    bloom = BloomFilter.sized_for(KEYS, most_blocks=KEYS * bits_per_key // BLOCK_BITS)
    filtered = bloom.apply(spark.range(KEYS + OTHERS), spark.range(KEYS), "id")
    true_positives, false_positives = filtered.selectExpr(
        f"count_if(id < {KEYS})", f"count_if(id >= {KEYS})"
    ).first()
    assert (bloom.hashes, true_positives) == (hashes, KEYS)
    assert (
        at_most
        > false_positives / OTHERS
        == pytest.approx(bloom.false_positive_rate(KEYS), rel=0.25)
    )


def test_broadcast_size_grows_with_key_count_up_to_limit(spark):
    assert [
        BloomFilter.sized_for(num_keys).blocks for num_keys in (0, 3200, 10**8, 10**12)
    ] == [1, 100, *[MAX_BLOCKS] * 2]
    assert (
        BloomFilter.sized_for(KEYS, most_blocks=50)
        .blocks_of(spark.range(KEYS), "id")
        .count()
        == 50
    )


def test_skips_prefilter_when_filter_would_be_saturated(spark):
    df = spark.range(10)
    assert bloom_prefilter(df, df, "id", count=10**9) is df
    assert bloom_prefilter(df, df, "id", count=10**8) is not df


def test_handles_duplicates_nulls_and_composite_keys(spark):
    df = create_df(
        spark, "a int, b string", [(1, "x"), (1, "x"), (1, "y"), (None, "x"), (2, None)]
    )
    keys_df = create_df(spark, "a int, b string", [(1, "x"), (1, "x"), (2, None)])
    assert collect_rows(bloom_prefilter(df, keys_df, "a", "b")) == [(1, "x"), (1, "x")]
    assert collect_rows(bloom_prefilter(df, keys_df.limit(0), "a", "b")) == []
    with pytest.raises(TypeError, match="same types"):
        bloom_prefilter(df, spark.range(1).toDF("a"), "a", count=1)
