"""Level-wise frequent itemset mining over bitsets (Agrawal and Srikant's Apriori, 1994).

Candidates are generated in a DataFrame, and their support is counted in tiles, each pairing a block of
candidates with a block of distinct baskets. This distributes the work evenly and keeps per-task memory
bounded as either input grows. FP-growth would instead collect all rows containing a frequent item into
a single task's FP-tree.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.sources.storage import materialize

BASKETS_PER_BLOCK = 50_000
CANDIDATES_PER_BLOCK = 5_000


def _group_into_blocks(rows: DataFrame, num_blocks: int, name: str) -> DataFrame:
    block_id = F.pmod(F.xxhash64(rows.columns[0]), F.lit(num_blocks)).alias(
        f"{name}_block"
    )
    return rows.groupBy(block_id).agg(F.collect_list(F.struct("*")).alias(name))


def _count_support(
    baskets: DataFrame,
    num_basket_blocks: int,
    candidates: DataFrame,
    num_candidate_blocks: int,
) -> DataFrame:
    """Return each candidate ``itemset`` with its support count in ``baskets``, omitting zero counts."""

    def count_tile_support(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for basket_block, candidate_block in zip(
                batch["baskets"], batch["candidates"]
            ):
                bitsets, weights = (
                    field.to_numpy() for field in basket_block.values.flatten()
                )
                itemsets = candidate_block.values.field(0).to_numpy()
                counts = np.array(
                    [
                        weights[bitsets & itemset == itemset].sum()
                        for itemset in itemsets
                    ]
                )
                yield pa.record_batch(
                    {"itemset": itemsets[counts > 0], "baskets": counts[counts > 0]}
                )

    tile_keys = ["baskets_block", "candidates_block"]

    def replicate_to_tiles(
        blocks: DataFrame, other_block_col: str, num_replicas: int
    ) -> DataFrame:
        replicated = blocks.withColumn(
            other_block_col, F.expr(f"explode(sequence(0L, {num_replicas - 1}))")
        )
        return replicated.repartition(
            num_basket_blocks * num_candidate_blocks + 1, *tile_keys
        )

    candidates = replicate_to_tiles(
        _group_into_blocks(candidates, num_candidate_blocks, "candidates"),
        "baskets_block",
        num_basket_blocks,
    )
    tiles = replicate_to_tiles(baskets, "candidates_block", num_candidate_blocks).join(
        candidates.hint("shuffle_hash"), tile_keys
    )
    partial_counts = tiles.mapInArrow(
        count_tile_support, "itemset bigint, baskets bigint"
    )
    return partial_counts.groupBy("itemset").agg(F.expr("sum(baskets) AS baskets"))


def _generate_candidates(itemsets: DataFrame, items: int) -> DataFrame:
    """Generate the candidate (k+1)-itemsets whose k-item subsets are all in ``itemsets``."""
    extended = itemsets.withColumn(
        "item", F.expr(f"explode(sequence(0, {items - 1}))")
    ).filter("getbit(itemset, item) = 0")
    subset_counts = extended.groupBy(
        F.expr("itemset | shiftleft(1L, item) AS itemset")
    ).count()
    return subset_counts.filter("count = bit_count(itemset)").select("itemset")


def frequent_itemsets(
    baskets: DataFrame, items: int, min_support_count: int
) -> DataFrame:
    """Return every ``itemset`` found in at least ``min_support_count`` baskets, with its support count.

    Only the lowest ``items`` bits are considered. Each row of ``baskets`` holds a non-null bitset and
    its weight (the number of baskets it represents). The input is read twice.
    """
    num_basket_blocks = baskets.count() // BASKETS_PER_BLOCK + 1
    basket_blocks = materialize(
        _group_into_blocks(baskets, num_basket_blocks, "baskets"), "baskets"
    )
    frequent_by_level = []
    frequent = baskets.sparkSession.range(1).toDF("itemset")
    while num_candidates := (
        candidates := _generate_candidates(frequent, items)
    ).count():
        support_counts = _count_support(
            basket_blocks,
            num_basket_blocks,
            candidates,
            num_candidates // CANDIDATES_PER_BLOCK + 1,
        )
        frequent_by_level.append(
            frequent := materialize(
                support_counts.filter(f"baskets >= {min_support_count}"), "itemsets"
            )
        )
    return reduce(DataFrame.union, frequent_by_level)
