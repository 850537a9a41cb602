"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in path length, and the number of edges never grows. Each edge is stored as a row
with a ``node`` and its lower-id ``neighbour``.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from caregauge.operators.joins import ROWS_PER_SLICE, salted_join
from caregauge.sources.storage import held, materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _with_min_neighbour(
    edges: DataFrame, is_skewed: bool, stack: ExitStack
) -> DataFrame:
    """Add ``lowest``, the minimum id of each node and its neighbours. Uses a window, or a salted join if skewed."""
    if not is_skewed:
        return edges.selectExpr(
            "*", "least(node, min(neighbour) OVER (PARTITION BY node)) AS lowest"
        )
    edges = stack.enter_context(held(edges, "edges"))
    min_ids = edges.groupBy("node").agg(F.expr("least(node, min(neighbour)) AS lowest"))
    return salted_join(edges, min_ids, ["node"], "inner", spread_by=["neighbour"])


def _large_star(edges: DataFrame, is_skewed: bool, stack: ExitStack) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum id in its neighbourhood, including itself."""
    edges_to_higher = _with_min_neighbour(
        _symmetrize_edges(edges), is_skewed, stack
    ).filter("neighbour > node")
    return edges_to_higher.selectExpr("neighbour AS node", "lowest AS neighbour")


def _small_star(edges: DataFrame, is_skewed: bool, stack: ExitStack) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum id among them."""
    edges_to_lower = _with_min_neighbour(edges, is_skewed, stack)
    return edges_to_lower.selectExpr(
        "if(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
    ).distinct()


def _convergence_stats(edges: DataFrame) -> Row:
    """Return the maximum ``degree`` and the count of ``unsettled`` nodes (degree > 1, with a lower-id neighbour)."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.expr("count(*) AS degree"), F.expr("min(neighbour) AS lowest"))
    )
    return nodes.selectExpr(
        "max(degree) AS degree", "count_if(lowest < node AND degree > 1) AS unsettled"
    ).first()


def connected_components(
    pairs: DataFrame, skew_threshold: int = ROWS_PER_SLICE
) -> DataFrame:
    """Map each ``node`` to its component's minimum id, ``root``, given edges as two columns of non-null ids.

    Roots have no row of their own. Each iteration is checkpointed, so losing an executor only reruns
    one iteration. A checkpoint is deleted once the next one is written.
    """
    src_col, dst_col = pairs.columns
    edges = pairs.selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS neighbour",
    )
    with ExitStack() as stack:
        edges = stack.enter_context(
            held(edges.filter("node <> neighbour").distinct(), "edges")
        )
        while (stats := _convergence_stats(edges)).unsettled:
            is_skewed = stats.degree > skew_threshold
            with stack.pop_all() as prev_stack:
                edges = _small_star(
                    _large_star(edges, is_skewed, prev_stack), is_skewed, prev_stack
                )
                edges = stack.enter_context(held(edges, "edges"))
        return materialize(edges.withColumnRenamed("neighbour", "root"), "roots")
