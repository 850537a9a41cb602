"""Verify candidate pairs within buckets and find the connected components of the resulting graph.

An item's ``node`` is a struct of non-null numbers, and the minimum node of a component is its ``root``.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.llm import buckets
from caregauge.llm.batches import Columns, map_batches, map_partitions
from caregauge.llm.workspace import Store
from caregauge.operators.components import connected_components

# Takes a batch's members and returns a function that maps left and right indices to a boolean similarity matrix.
type Verifier = Callable[
    [pa.StructArray], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

# Graphs with up to this many edges (a few megabytes) run in a single task to avoid repeated shuffles.
LINKS_PER_TASK = 250_000


def _label_components(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of ``count`` nodes with the minimum index in its component, given edges from ``src`` to ``dst``."""
    labels = np.arange(count)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        src, dst = labels[src], labels[dst]
        src, dst = src[src != dst], dst[src != dst]
    return labels


def find_tile_representatives(
    left: np.ndarray, right: np.ndarray, is_similar: np.ndarray
) -> np.ndarray:
    """Return each member's component representative within a tile, left members first.

    Edges to these representatives produce the same components as the full set of similar pairs.
    """
    rows, columns = np.nonzero(is_similar)
    return np.append(left, right)[
        _label_components(len(left) + len(right), rows, columns + len(left))
    ]


def _find_components_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if edge_batches := list(batches):
        endpoints = pa.concat_arrays(
            [batch[side] for side in (0, 1) for batch in edge_batches]
        )
        fields = np.column_stack([field.to_numpy() for field in endpoints.flatten()])
        _, first_indices, node_ids = np.unique(
            fields, axis=0, return_index=True, return_inverse=True
        )
        labels = _label_components(len(first_indices), *node_ids.reshape(2, -1))
        non_root = labels != np.arange(len(labels))
        yield {
            "node": endpoints.take(first_indices[non_root]),
            "root": endpoints.take(first_indices[labels[non_root]]),
        }


def find_connected_components(links: DataFrame, store: Store) -> DataFrame:
    """Return each ``node`` and its component's ``root`` from a two-column edge list. Root nodes get no row."""
    links, node_type = store(links, "links"), links.dtypes[0][1]
    if links.count() > LINKS_PER_TASK:
        return connected_components(links)
    return store(
        map_partitions(
            links.coalesce(1),
            _find_components_in_memory,
            f"node {node_type}, root {node_type}",
        ),
        "roots",
    )


def _build_spanning_edges(verifier: Verifier, tiles: pa.RecordBatch) -> Columns:
    members = tiles["members"].flatten()
    compare = verifier(members)
    edges = [np.empty((2, 0), np.int64)]
    for left, right in buckets.iter_tile_sides(tiles):
        if len(left) and len(right):
            edges.append(
                np.stack(
                    [
                        np.append(left, right),
                        find_tile_representatives(left, right, compare(left, right)),
                    ]
                )
            )
    src, dst = np.unique(np.concatenate(edges, axis=1), axis=1)
    nodes = members.field("node")
    return {"node": nodes.take(src[src != dst]), "root": nodes.take(dst[src != dst])}


def find_similarity_components(
    members: DataFrame,
    items: DataFrame,
    verifier: Verifier,
    block_size: int,
    store: Store,
) -> DataFrame:
    """Return what ``find_connected_components`` would give after an all-pairs comparison within each bucket.

    ``members`` holds materialized entries with their bucket's ``size``. ``items`` maps each ``key`` to its ``node``
    and the verifier's inputs. Oversized buckets are first compared in overlapping blocks. A second pass skips
    pairs within each bucket's largest component and compares all other pairs.
    """
    node_type = dict(items.dtypes)["node"]

    def build_edges(assignments: DataFrame) -> DataFrame:
        tiles = buckets.collect_tile_members(
            assignments.select(*buckets.TILE_KEY, "key", "left", "right").join(
                items, "key"
            )
        )
        return map_batches(
            tiles,
            partial(_build_spanning_edges, verifier),
            f"node {node_type}, root {node_type}",
        ).distinct()

    roots = find_connected_components(
        build_edges(buckets.assign_overlapping_tiles(members, block_size)), store
    )
    oversized = members.filter(f"size > {block_size}")
    if oversized.isEmpty():
        return roots
    oversized = oversized.join(items.select("key", "node"), "key").join(
        roots, "node", "left"
    )
    oversized = store(
        oversized.selectExpr("bucket", "key", "weight", "coalesce(root, node) AS root"),
        "crowds",
    )
    component_sizes = oversized.groupBy("bucket", "root").agg(
        F.sum("weight").alias("size")
    )
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.expr("max(struct(size, root)) AS core"), F.sum("size").alias("size")
    )
    bucket_stats = store(bucket_stats.filter("core.size < size"), "cores")
    if bucket_stats.isEmpty():
        return roots
    second_pass_members = buckets.join_bucket_stats(oversized, bucket_stats).selectExpr(
        "bucket",
        "key",
        "root <> core.root AS left",
        "true AS right",
        "size - core.size AS left_size",
        "size AS right_size",
    )
    return find_connected_components(
        roots.union(
            build_edges(buckets.assign_grid_tiles(second_pass_members, block_size))
        ),
        store,
    )
