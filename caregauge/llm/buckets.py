"""Blockwise comparison of items that share a signature, without materializing pairs or collecting large buckets.

An entry assigns the item ``key`` to a ``bucket``. Its ``weight`` is 1, or more for a large item,
and a bucket's ``size`` is the sum of its weights. Items are compared in tiles: a tile is one row
with a block of ``left`` members and a block of ``right`` members. Most buckets fit in a single tile.
Skewed buckets are split into many tiles, which are distributed across the cluster like any other rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregauge.llm.workspace import Store
from caregauge.operators.joins import salted_join

TILE_KEY = ["bucket", "row", "column"]


def filter_colliding_buckets(
    entries: DataFrame, store: Store, having: Column | None = None
) -> DataFrame:
    """Return the entries of buckets that have more than one entry, with the bucket ``size`` added.

    Buckets with identical entries are deduplicated. ``having`` is an additional aggregate filter on each bucket.
    """
    members_hash = F.bit_xor(
        F.xxhash64(*(name for name in entries.columns if name != "bucket"))
    )
    condition = F.count("*") > 1 if having is None else (F.count("*") > 1) & having
    buckets = entries.groupBy("bucket").agg(
        F.sum("weight").alias("size"),
        members_hash.alias("roster"),
        condition.alias("wanted"),
    )
    buckets = (
        buckets.filter("wanted")
        .groupBy("roster", "size")
        .agg(F.min("bucket").alias("bucket"))
        .drop("roster")
    )
    return join_bucket_stats(entries, store(buckets, "buckets"))


def join_bucket_stats(entries: DataFrame, buckets: DataFrame) -> DataFrame:
    """Join entries to per-bucket statistics, salting skewed buckets based on their ``size``."""
    return salted_join(
        entries, buckets, ["bucket"], "inner", spread_by=["key"], counted_in="size"
    )


def assign_grid_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Assign members to tiles so that every ``left``/``right`` pair in a bucket occurs exactly once.

    ``left_size`` and ``right_size`` hold the bucket's total weight on each side and must be non-zero.
    """
    passthrough_cols = [
        name
        for name in members.columns
        if name not in ("left", "right", "left_size", "right_size", "size")
    ]
    grid = members.selectExpr(
        "*",
        f"ceil(left_size / {block_size}) AS high",
        f"ceil(right_size / {block_size}) AS wide",
    )
    grid = grid.selectExpr(
        "*",
        "pmod(xxhash64(key), high) AS own_row",
        "pmod(xxhash64(key), wide) AS own_column",
    )
    row_cells = "if(left, sequence(own_row * wide, own_row * wide + wide - 1), array())"
    column_cells = "if(right, sequence(own_column, high * wide - 1, wide), array())"
    return grid.selectExpr(
        "*", f"explode(array_union({row_cells}, {column_cells})) AS cell"
    ).selectExpr(
        *passthrough_cols,
        "cell div wide AS row",
        "cell % wide AS column",
        "left AND cell div wide = own_row AS left",
        "right AND cell % wide = own_column AS right",
    )


def assign_triangular_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Assign members to tiles so that each pair in a bucket is compared in exactly one, unless both are ``in_core``.

    ``core_size`` is the total weight of the core members and must be less than the bucket's ``size``. Diagonal
    tiles have the same members on both sides.
    """
    passthrough_cols = [
        name for name in members.columns if name not in ("in_core", "core_size", "size")
    ]
    blocks = members.selectExpr(
        "*",
        f"ceil((size - core_size) / {block_size}) AS strays",
        f"ceil(core_size / {block_size}) AS cores",
    )
    blocks = blocks.selectExpr(
        "*",
        "if(in_core, strays + pmod(xxhash64(key), cores), pmod(xxhash64(key), strays)) AS own",
        "explode(sequence(0L, strays + if(in_core, 0, cores) - 1)) AS facing",
    )
    return blocks.selectExpr(
        *passthrough_cols,
        "least(own, facing) AS row",
        "greatest(own, facing) AS column",
        "own <= facing AS left",
        "own >= facing AS right",
    )


def assign_overlapping_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Use one tile per bucket if it fits; otherwise hash each member to up to two tiles. Members are on both sides.

    Cost is linear in the member count, yet a large group of similar members is very likely to stay connected.
    """
    num_tiles = f"ceil(2 * size / {block_size})"
    tile_ids = f"array_distinct(array(pmod(xxhash64(bucket, key), {num_tiles}), pmod(xxhash64(key, bucket), {num_tiles})))"
    assigned = members.selectExpr(
        "* EXCEPT (size)",
        f"explode(if(size > {block_size}, {tile_ids}, array(0L))) AS row",
    )
    return assigned.selectExpr("*", "row AS column", "true AS left", "true AS right")


def collect_tile_members(assigned: DataFrame) -> DataFrame:
    """Aggregate to one row per tile, collecting all other columns into a ``members`` array of structs."""
    member = F.struct(*(name for name in assigned.columns if name not in TILE_KEY))
    return assigned.groupBy(*TILE_KEY).agg(F.collect_list(member).alias("members"))


def iter_tile_sides(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over each tile's left and right members, as indices into ``tiles["members"].flatten()``."""
    members = tiles["members"].flatten()
    offsets = tiles["members"].offsets.to_numpy()

    def split_by_tile(side: str) -> list[np.ndarray]:
        indices = np.flatnonzero(members.field(side).to_numpy(zero_copy_only=False))
        return np.split(indices, np.searchsorted(indices, offsets[1:-1] - offsets[0]))

    return zip(split_by_tile("left"), split_by_tile("right"))
