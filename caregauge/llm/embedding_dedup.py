"""Find near-duplicate embeddings: retrieve candidates by binary code, then verify them by cosine similarity.

Identical vectors are deduplicated first. Each distinct vector is indexed in every Hamming table (see ``quantiser``)
with only a fixed-size sketch of its code. Entries with a candidate in their bucket are then joined to their full codes
and vectors for reranking. A pair counts only in the first table where it collides, and is never materialized as a row.
Members of a dense cluster (see ``cliques``) are compared only with vectors outside it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.llm import buckets
from caregauge.llm.batches import Columns, map_batches, map_partitions
from caregauge.llm.cliques import NO_CLIQUE, Cliques
from caregauge.llm.clusters import find_tile_representatives, find_connected_components
from caregauge.llm.documents import (
    DIGEST_KEY,
    digest_columns,
    fill_null_id,
    restore_null_id,
)
from caregauge.llm.quantiser import SKETCH_TABLES, Quantiser
from caregauge.llm.workspace import Store, workspace
from caregauge.operators.joins import salted_join
from caregauge.sources.storage import materialize

_NODE_TYPE = "struct<id: long, key: long>"


@dataclass(frozen=True)
class EmbeddingIndex:
    """Index settings: ``threshold`` is the minimum cosine similarity, and ``recall`` the target at that similarity.

    The rotation and the clique centres are fitted on at most ``sample_size`` distinct vectors. Hash keys get longer
    as the dataset grows to keep about ``bucket_size`` vectors per bucket, and hash tables are added to maintain recall.
    """

    threshold: float = 0.9
    recall: float = 0.98
    sample_size: int = 10_000
    bucket_size: int = 256
    block_size: int = 512

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("the threshold and the recall must lie between 0 and 1")

    def key_bits(self, vector_count: int) -> int:
        return min(
            max(8, math.ceil(math.log2(1 + vector_count / self.bucket_size))), 31
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    # Scaling by a power of two is exact, and avoids overflow or underflow when squaring very large or small components.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_matrix(lists: pa.ListArray, rows: np.ndarray) -> np.ndarray:
    return lists.take(rows).flatten().to_numpy().reshape(len(rows), -1)


def _group_by_dimension(vectors: pa.ListArray) -> Iterator[tuple[int, np.ndarray]]:
    dimensions = vectors.value_lengths().to_numpy()
    return (
        (int(dimension), np.flatnonzero(dimensions == dimension))
        for dimension in np.unique(dimensions)
    )


def _encode_vectors(distinct_vectors: DataFrame, index: EmbeddingIndex) -> DataFrame:
    """Assign each vector a ``code`` and ``clique``, fitting a separate quantiser and cliques per vector length."""
    count = distinct_vectors.count()

    def fit(vectors: np.ndarray) -> tuple[Quantiser, Cliques]:
        quantiser = Quantiser.fit(
            vectors, index.key_bits(count), index.threshold, index.recall
        )
        return quantiser, Cliques.fit(vectors, index.threshold)

    sample = distinct_vectors.filter(
        f"pmod(digest, {count // index.sample_size + 1}) = 0"
    ).orderBy(*DIGEST_KEY)
    sample = (
        sample.select("embedding")
        .limit(index.sample_size)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    models = {
        dimension: fit(_l2_normalize(_to_matrix(sample, rows)))
        for dimension, rows in _group_by_dimension(sample)
    }
    passthrough_cols = ("key", "node", "copies")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for dimension, rows in _group_by_dimension(batch["embedding"]):
                quantiser, cliques = models.get(dimension) or fit(
                    np.empty((0, dimension))
                )
                vectors = _l2_normalize(_to_matrix(batch["embedding"], rows))
                codes = quantiser.codes(vectors)
                yield {name: batch[name].take(rows) for name in passthrough_cols} | {
                    "dimension": np.full(len(rows), dimension),
                    "radius": np.full(len(rows), quantiser.radius),
                    "clique": cliques.numbers(vectors),
                    "code": pa.FixedSizeListArray.from_arrays(
                        codes.ravel(), codes.shape[1]
                    ),
                }

    schema = f"key long, node {_NODE_TYPE}, copies long, dimension int, radius int, clique int, code array<int>"
    return map_partitions(
        distinct_vectors.select(*passthrough_cols, "embedding"), encode, schema
    )


def _iter_candidate_pairs(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the left indices, right indices and candidate mask of each tile that has candidate pairs.

    A candidate pair has sketches within the Hamming radius, shares no clique and first collides in this table.
    With only sketches as input, some earlier collisions go undetected, so more pairs pass the filter.
    """
    members = tiles["members"].flatten()
    codes = members.field("code")
    radius, clique = (members.field(name).to_numpy() for name in ("radius", "clique"))
    tables = tiles["bucket"].field("table").to_numpy()
    is_diagonal = np.equal(tiles["row"], tiles["column"])
    for tile, (left, right) in enumerate(buckets.iter_tile_sides(tiles)):
        if len(left) and len(right):
            distance = np.zeros((len(left), len(right)), np.uint16)
            is_new = (
                left[:, None] < right
                if is_diagonal[tile]
                else np.ones(distance.shape, bool)
            )
            is_new &= (clique[left, None] != clique[right]) | (
                clique[right] == NO_CLIQUE
            )
            for table, (left_codes, right_codes) in enumerate(
                zip(_to_matrix(codes, left).T, _to_matrix(codes, right).T.copy())
            ):
                differing_bits = np.bitwise_count(left_codes[:, None] ^ right_codes)
                if table < SKETCH_TABLES:
                    distance += differing_bits
                if table < tables[tile]:
                    is_new &= differing_bits > 0
            if (is_candidate := is_new & (distance <= radius[left[0]])).any():
                yield left, right, is_candidate


def _retrieve_candidates(tiles: pa.RecordBatch) -> Columns:
    """Return the members that have at least one candidate in their tile."""
    members = tiles["members"].flatten()
    has_candidate = np.zeros(len(members), bool)
    for left, right, is_candidate in _iter_candidate_pairs(tiles):
        has_candidate[left[is_candidate.any(axis=1)]] = has_candidate[
            right[is_candidate.any(axis=0)]
        ] = True
    tile_indices = np.repeat(
        np.arange(len(tiles)), tiles["members"].value_lengths().to_numpy()
    )[has_candidate]
    tile_keys = {name: tiles[name].take(tile_indices) for name in buckets.TILE_KEY}
    return tile_keys | {
        name: members.field(name).filter(has_candidate)
        for name in ("key", "left", "right")
    }


def _rerank_candidates(threshold: float, tiles: pa.RecordBatch) -> Columns:
    """Verify candidates by cosine similarity; return each matched member's match count and tile representative."""
    members = tiles["members"].flatten()
    vectors = members.field("embedding")
    copies = members.field("copies").to_numpy()
    match_counts = np.zeros(len(members), np.int64)
    representatives = [np.empty((2, 0), np.int64)]
    for left, right, is_candidate in _iter_candidate_pairs(tiles):
        is_match = is_candidate & (
            _l2_normalize(_to_matrix(vectors, left))
            @ _l2_normalize(_to_matrix(vectors, right)).T
            >= threshold
        )
        match_counts[left] += is_match @ copies[right]
        match_counts[right] += copies[left] @ is_match
        representatives.append(
            np.stack(
                [
                    np.append(left, right),
                    find_tile_representatives(left, right, is_match),
                ]
            )
        )
    indices, representatives = np.unique(
        np.concatenate(representatives, axis=1), axis=1
    )
    indices, representatives = (
        indices[match_counts[indices] > 0],
        representatives[match_counts[indices] > 0],
    )
    # A member on both sides of its tile may have two representatives; count its matches only on the first row.
    row_counts = match_counts[indices] * (np.diff(indices, prepend=-1) > 0)
    return {
        "node": members.field("node").take(indices),
        "root": members.field("node").take(representatives),
        "links": row_counts,
    }


def _assign_tiles(encoded: DataFrame, block_size: int, store: Store) -> DataFrame:
    """Bucket codes by Hamming table and assign tiles. A bucket's largest clique is its core if it exceeds a block."""
    entries = encoded.selectExpr("*", "posexplode(code) AS (table, value)")
    sketch = f"slice(code, 1, {SKETCH_TABLES}) AS code"
    entries = entries.selectExpr(
        "struct(value, table, dimension) AS bucket", "key", sketch, "radius", "clique"
    )
    is_core = f"clique <> {NO_CLIQUE} AND count > {block_size}"
    clique_counts = entries.groupBy("bucket", "clique").count()
    bucket_stats = clique_counts.groupBy("bucket").agg(
        F.sum("count").alias("size"),
        F.expr(f"max(struct(count, clique)) FILTER (WHERE {is_core}) AS core"),
    )
    bucket_stats = store(
        bucket_stats.filter("size > coalesce(core.count, 1)"), "buckets"
    )
    members = buckets.join_bucket_stats(entries, bucket_stats).selectExpr(
        "* EXCEPT (core)",
        "clique <=> core.clique AS in_core",
        "coalesce(core.count, 0) AS core_size",
    )
    return buckets.assign_triangular_tiles(members, block_size)


def _build_clique_edges(encoded: DataFrame) -> DataFrame:
    """Connect clique members via their root. There are fewer cliques than sampled vectors, bounding the broadcast."""
    members = encoded.filter(f"clique <> {NO_CLIQUE}")
    cliques = members.groupBy("dimension", "clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    members = members.join(F.broadcast(cliques), ["dimension", "clique"])
    return members.selectExpr("node", "root", "total - copies AS links")


def _build_similarity_edges(
    distinct_vectors: DataFrame, index: EmbeddingIndex, store: Store
) -> DataFrame:
    """Return edges from ``node`` to ``root``, each with a partial match count for the node in ``links``."""
    encoded = store(_encode_vectors(distinct_vectors, index), "codes")
    assignments = _assign_tiles(encoded, index.block_size, store)
    candidate_schema = assignments.select(
        *buckets.TILE_KEY, "key", "left", "right"
    ).schema.toDDL()
    candidates = map_batches(
        buckets.collect_tile_members(assignments),
        _retrieve_candidates,
        candidate_schema,
    )
    vectors = distinct_vectors.select("key", "embedding").join(
        encoded.drop("dimension"), "key"
    )
    tiles = buckets.collect_tile_members(candidates.join(vectors, "key"))
    reranked = map_batches(
        tiles,
        partial(_rerank_candidates, index.threshold),
        f"node {_NODE_TYPE}, root {_NODE_TYPE}, links long",
    )
    return reranked.union(_build_clique_edges(encoded))


def find_near_duplicate_vectors(
    embeddings: DataFrame, index: EmbeddingIndex = EmbeddingIndex()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

    ``n_links`` counts the other rows found with a double-precision cosine similarity of at least the threshold.
    ``component_id`` is the minimum id in the row's connected component, and ``kept`` is true if that is its own id.
    Null, empty and zero vectors, and those with a null or non-finite element, match nothing. Vectors of different
    lengths never match. Repeated rows count as duplicates of each other. A row with a null id sorts last and
    is kept only if every id in its component is null. Other columns are ignored.
    """
    # Spark sorts NaN above every number, and a null element makes ``array_contains`` return null.
    min_expr = "array_min(embedding)"
    max_expr = "array_max(embedding)"
    infinity = "double('inf')"
    is_valid = (
        f"{min_expr} > -{infinity} AND {max_expr} < {infinity} AND ({min_expr} <> 0 OR {max_expr} <> 0)"
        f" AND NOT array_contains(embedding, {infinity})"
    )
    rows = embeddings.select(
        "vec_id",
        "embedding",
        *digest_columns("embedding"),
        F.expr(f"({is_valid}) IS TRUE AS usable"),
    )
    with workspace(embeddings.sparkSession) as store:
        distinct_vectors = rows.filter("usable").groupBy(*DIGEST_KEY)
        distinct_vectors = distinct_vectors.agg(
            F.min(fill_null_id("vec_id")).alias("id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
        distinct_vectors = store(
            distinct_vectors.withColumn("key", F.monotonically_increasing_id()),
            "vectors",
        )
        distinct_vectors = distinct_vectors.withColumn("node", F.struct("id", "key"))
        edges = store(_build_similarity_edges(distinct_vectors, index, store), "linked")
        roots = find_connected_components(
            edges.filter("node <> root").select("node", "root").distinct(), store
        )
        groups = distinct_vectors.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        groups = groups.filter("copies > 1 OR links > 0").join(roots, "node", "left")
        groups = groups.selectExpr(
            *DIGEST_KEY,
            "true AS usable",
            "copies",
            "links",
            "coalesce(root.id, id) AS lowest",
        )
        groups = materialize(groups, "groups")
    # Invalid vectors are often identical and never match, so rehash their join key by id to avoid skew.
    rows = rows.selectExpr(
        "vec_id", "if(usable, digest, xxhash64(vec_id)) AS digest", "check", "usable"
    )
    rows = salted_join(
        rows,
        groups,
        [*DIGEST_KEY, "usable"],
        "left",
        spread_by=["vec_id"],
        counted_in="copies",
    )
    component = restore_null_id(F.col("lowest"), "vec_id")
    return rows.select(
        "vec_id",
        F.expr("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
