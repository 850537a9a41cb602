"""Exploding joins, where a few input rows for one key fan out into many output rows.

Adaptive query execution detects skew from input size in bytes, so it never splits these joins.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.operators.joins import MAX_HOT_KEYS

ROWS_PER_PRODUCT = 100_000


@dataclass(frozen=True)
class LargeProducts:
    """Join keys whose Cartesian product is too large for one task, with their salt bucket count in ``_slices``."""

    keys: list[str]
    slices: DataFrame
    partitions: int

    @classmethod
    def among(cls, factors: DataFrame, keys: Sequence[str]) -> "LargeProducts | None":
        """Find high fan-out keys from rows tagged with their join input in ``factor``. Return None if none exist."""
        sizes = (
            factors.groupBy(*keys, "factor")
            .count()
            .groupBy(*keys)
            .agg(F.product("count").alias("size"))
        )
        return cls.sized(sizes, keys)

    @classmethod
    def sized(cls, sizes: DataFrame, keys: Sequence[str]) -> "LargeProducts | None":
        """Find high fan-out keys from each key's output row count in ``size``. Return None if none exist.

        Only the ``MAX_HOT_KEYS`` largest are kept, to cap the broadcast. Any other key yields a small share of rows.
        """
        spark = sizes.sparkSession
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        oversized = (
            sizes.filter(f"size > {ROWS_PER_PRODUCT}")
            .orderBy(F.desc("size"), *keys)
            .limit(MAX_HOT_KEYS)
        )
        hot_keys = oversized.selectExpr(
            *keys,
            f"ceil(least(size / {ROWS_PER_PRODUCT}, {4 * partitions})) AS _slices",
        ).toArrow()
        return (
            cls(list(keys), F.broadcast(spark.createDataFrame(hot_keys)), partitions)
            if len(hot_keys)
            else None
        )

    def only(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.slices, self.keys, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.slices, self.keys, "left_anti")

    def multiply(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Left join the high fan-out keys only, salting ``left`` and replicating ``right`` to every salt bucket."""
        salt = F.pmod(F.xxhash64(*left.columns), "_slices")
        left = left.join(self.slices, self.keys).withColumn("_slices", salt)
        right = right.join(self.slices, self.keys).withColumn(
            "_slices", F.expr("explode(sequence(0L, _slices - 1))")
        )
        # An explicit partition count stops AQE from coalescing the small input back into one task.
        join_keys = [*self.keys, "_slices"]
        return (
            left.repartition(self.partitions, *join_keys)
            .join(right.hint("shuffle_hash"), join_keys, "left")
            .drop("_slices")
        )
