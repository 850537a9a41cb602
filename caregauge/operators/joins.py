"""Skew-aware joins for a left side with hot keys or many null keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
It can't help in the common case where the right side was just aggregated by the join key.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SLICE = 10_000
MAX_SALT_BUCKETS = 65_536
# Caps the broadcast at this many (key, bucket count) pairs. Any key beyond the cap holds less than
# 1 / MAX_HOT_KEYS of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000
# Sample fraction ``find_skewed_parents`` uses to estimate key frequencies. Affects partitioning only, not results.
_PROBED = 0.002


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    sized_like: DataFrame | None = None,
    counted_in: str | None = None,
    rows_per_slice: int = ROWS_PER_SLICE,
    distinct: bool = False,
) -> DataFrame:
    """Return ``rows.join(other, keys, how)``, salting the hot keys of ``rows``.

    Each hot key gets salt buckets in proportion to its row count, and rows are assigned to them by
    hashing ``spread_by``. Only the rows of ``other`` with a hot key are replicated, once per bucket.

    Pass ``sized_like`` to count keys in a DataFrame that is cheaper to rescan than ``rows``. If ``other``
    is an aggregate of ``rows`` with one row per key, ``counted_in`` may name its row count column.
    With ``distinct``, the result is deduplicated within each bucket, which needs no extra shuffle.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    if any(
        rows.schema[key].dataType.simpleString()
        != other.schema[key].dataType.simpleString()
        for key in keys
    ):
        raise TypeError(
            f"the keys {', '.join(keys)} must have the same types on both sides, to hash alike"
        )
    key_hash = F.xxhash64(*keys)
    if counted_in:
        counts = other.select(
            key_hash.alias("_key_hash"), F.col(counted_in).alias("count")
        )
    else:
        counts = (
            (rows if sized_like is None else sized_like)
            .groupBy(key_hash.alias("_key_hash"))
            .count()
        )
    hot_keys = (
        counts.filter(f"count > {rows_per_slice}")
        .orderBy(F.desc("count"), "_key_hash")
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            "_key_hash",
            f"least(ceil(count / {rows_per_slice}), {MAX_SALT_BUCKETS}) AS _slices",
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_buckets = df.join(
            F.broadcast(hot_keys), key_hash == F.col("_key_hash"), "left"
        )
        return with_buckets.selectExpr(
            "* EXCEPT (_key_hash, _slices)", f"{salt_expr} AS _slice"
        )

    left = add_salt(
        rows, f"coalesce(pmod(xxhash64({', '.join(spread_by)}), _slices), 0)"
    )
    right = add_salt(other, "explode(sequence(0L, coalesce(_slices - 1, 0)))")
    joined = left.join(
        right.hint("shuffle_hash") if counted_in else right, [*keys, "_slice"], how
    )
    return (joined.distinct() if distinct else joined).drop("_slice")


def find_skewed_parents(children: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the skewed parent ids for each foreign key, with their salt bucket count in ``_slices``.

    ``children`` maps each foreign key column to its child table. Columns without skewed ids are omitted.
    """
    samples = (
        df.selectExpr(f"'{key}' AS link", f"{key} AS id").sample(_PROBED, seed=0)
        for key, df in children.items()
    )
    counts = reduce(DataFrame.union, samples).dropna().groupBy("link", "id").count()
    num_buckets = F.least(
        F.ceil(F.col("count") / (_PROBED * ROWS_PER_SLICE)), F.lit(MAX_SALT_BUCKETS)
    )
    skewed = counts.withColumn("_slices", num_buckets).filter("_slices > 1")
    hot_ids = (
        skewed.orderBy(F.desc("count"), "link", "id").limit(MAX_HOT_KEYS).toArrow()
    )
    return {
        key: counts.sparkSession.createDataFrame(hot_ids)
        .filter(f"link = '{key}'")
        .selectExpr(f"id AS {key}", "_slices")
        for key in set(hot_ids["link"].to_pylist())
    }


def deduplicate_with_counts(rows: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by ``keys``, adding the row count as ``_copies``. Rows with equal keys must be exact duplicates."""
    first_values = (
        F.first(name).alias(name) for name in rows.columns if name not in keys
    )
    return rows.groupBy(*keys).agg(F.expr("count(*) AS _copies"), *first_values)


def join_parents(
    rows: DataFrame, parents: DataFrame, key: str, hot_keys: DataFrame | None = None
) -> DataFrame:
    """Inner join ``rows`` to ``parents`` after ``deduplicate_with_counts``, shuffling each side only once.

    If ``hot_keys`` is given, those keys are salted and the result includes the salt column ``_slice``.
    Grouping the result by the key, the salt (if present) and any other columns needs no extra shuffle.
    """
    join_keys = [key]
    if hot_keys is not None:
        salt = F.pmod(F.xxhash64(F.spark_partition_id(), *rows.columns), "_slices")
        bucket_counts = F.broadcast(hot_keys)
        rows, parents = (
            df.join(bucket_counts, key, "left").fillna({"_slices": 1})
            for df in (rows, parents)
        )
        rows = rows.withColumn("_slice", salt).drop("_slices")
        parents = parents.withColumn(
            "_slice", F.expr("explode(sequence(0L, _slices - 1))")
        ).drop("_slices")
        join_keys.append("_slice")
    return rows.join(deduplicate_with_counts(parents, *join_keys), join_keys)


def null_salted_key(key: str, spread_by: Sequence[str]) -> str:
    """Return SQL for the partition key of ``left_join_salting_nulls``: the key, or a salt where it is null."""
    return f"coalesce({key}, string(xxhash64({', '.join(spread_by)})))"


def left_join_salting_nulls(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], *, spread_by: Sequence[str]
) -> DataFrame:
    """Left join, salting nulls in the first key (a string column) so they don't all land in one task."""
    nullable_key, *rest = keys
    salted_key = null_salted_key(nullable_key, spread_by)
    conditions = [
        f"{nullable_key} IS NOT NULL",
        f"{salted_key} = _other_{nullable_key}",
        *(f"{key} = _other_{key}" for key in rest),
    ]
    aliases = {key: f"_other_{key}" for key in keys}
    return rows.join(
        other.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), "left"
    ).drop(*aliases.values())


def distinct_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct keys of ``rows``, for the right side of a semi or anti join where either side may be skewed.

    The keys are grouped as a single struct, which forces the join to reshuffle them so AQE can split its left side.
    """
    return (
        rows.selectExpr(f"struct({', '.join(keys)}) AS keys")
        .distinct()
        .select("keys.*")
    )


def join_copartitioned(
    rows: DataFrame, other: DataFrame, group_key: str, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``group_key`` and the integer ``keys``, for inputs co-partitioned by ``group_key`` alone.

    Spark shuffles unless both sides are partitioned by all equi-join keys. So only ``group_key`` is written as an
    equality, and ``keys`` are compared for every pair of rows in a group. Each group must be small on one side.
    """
    aliases = {name: f"_other_{name}" for name in (group_key, *keys)}
    conditions = [
        f"{group_key} = {aliases[group_key]}",
        *(f"({key} ^ {aliases[key]}) = 0" for key in keys if key != group_key),
    ]
    return rows.join(
        other.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())
