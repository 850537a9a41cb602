"""Skew-resistant ordered window operations that avoid sorting all of a key's rows in one task.

A plain window partitioned by key would put a key holding a third of the rows on a single core.
Instead, rows are range-partitioned into consecutive blocks of roughly equal size, regardless of the
key and time distribution, and windows run within each block. Only the rows at block boundaries are
then shuffled to their key's partition: at most two per shuffle partition.

Rows are ordered by ``time_col``, then by ``tiebreaker``, which must be unique within a key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregauge.sources.storage import materialize


def _with_block_id(df: DataFrame, *order_by: str) -> DataFrame:
    """Add ``_block``, the ascending range partition id. Bounds are fixed once per job, so task retries agree."""
    return df.repartitionByRange(*order_by).withColumn("_block", F.spark_partition_id())


def _lane(is_boundary: str) -> Column:
    """Return a partition key that groups the boundary rows of all blocks and leaves other rows in their block."""
    return F.expr(f"if({is_boundary}, NULL, _block)")


def with_history(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    first: Sequence[str] = (),
    last: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key, plus values from the preceding rows.

    For each column in ``first``, ``first_<name>`` is the first non-null value in the preceding rows; likewise
    ``last_<name>`` for ``last``. Blocks are materialized eagerly so that both passes see the same boundaries.
    """
    blocks = materialize(_with_block_id(df, key, *order_by), "blocks")
    agg_specs = [(f"first_{name}", name, "min_by", F.first) for name in first]
    agg_specs += [(f"last_{name}", name, "max_by", F.last) for name in last]
    block_aggs = (
        F.expr(
            f"{agg_fn}({name}, struct({', '.join(order_by)})) FILTER (WHERE {name} IS NOT NULL) AS {alias}"
        )
        for alias, name, agg_fn, _ in agg_specs
    )
    prior_blocks = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        blocks.groupBy(key, "_block")
        .agg(F.expr("count(*) AS _rows"), *block_aggs)
        .select(
            key,
            "_block",
            F.sum("_rows").over(prior_blocks).alias("_rows"),
            *(
                window_fn(alias, ignorenulls=True).over(prior_blocks).alias(alias)
                for alias, _, _, window_fn in agg_specs
            ),
        )
    )
    block_window = Window.partitionBy(key, "_block").orderBy(*order_by)
    prior_rows = block_window.rowsBetween(Window.unboundedPreceding, -1)
    history_cols = {
        "position": F.expr("coalesce(_rows, 0)") + F.row_number().over(block_window)
    }
    for name in first:
        history_cols[f"first_{name}"] = F.coalesce(
            f"first_{name}", F.first(name, ignorenulls=True).over(prior_rows)
        )
    for name in last:
        history_cols[f"last_{name}"] = F.coalesce(
            F.last(name, ignorenulls=True).over(prior_rows), f"last_{name}"
        )
    # Only a block's first key can have rows in earlier blocks, so at most one row per shuffle partition is broadcast.
    blocks = blocks.join(
        F.broadcast(carryover.filter("_rows > 0")), [key, "_block"], "left"
    )
    partitioned = blocks.repartitionById(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_block"
    )
    return partitioned.withColumns(history_cols).select(*df.columns, *history_cols)


def with_previous(
    df: DataFrame, key: str, time_col: str, tiebreaker: str, columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct holding ``columns`` from the preceding row with the same key."""
    previous_row = F.lag(F.struct(*columns))
    block_window = Window.partitionBy(key, "_block").orderBy(time_col, tiebreaker)
    lagged = _with_block_id(df, key, time_col, tiebreaker).withColumns(
        {
            "previous": previous_row.over(block_window),
            "_next": F.lead(time_col).over(block_window),
        }
    )
    boundary_window = Window.partitionBy(
        key, _lane("previous IS NULL OR _next IS NULL")
    ).orderBy(time_col, tiebreaker)
    return lagged.withColumn(
        "previous", F.coalesce("previous", previous_row.over(boundary_window))
    ).drop("_block", "_next")


def with_latest_before(
    df: DataFrame, key: str, time_col: str, tiebreaker: str, event: Column
) -> DataFrame:
    """Add ``latest``, the key's last non-null ``event`` at a strictly earlier time (an as-of self-join)."""
    # Emit each event as an extra marker row, sorted after the data rows with the same timestamp so they don't see it.
    order_by = (time_col, "_announces", tiebreaker)
    with_markers = (
        df.withColumn("_event", event)
        .withColumn(
            "_announces",
            F.expr("explode(if(_event IS NULL, array(false), array(false, true)))"),
        )
        .withColumn("_event", F.expr("if(_announces, _event, NULL)"))
    )
    block_window = Window.partitionBy(key, "_block").orderBy(*order_by)
    last_event = F.last("_event", ignorenulls=True).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = _with_block_id(with_markers, key, *order_by).withColumns(
        {"latest": last_event, "_next": F.lead(time_col).over(block_window)}
    )

    # Look up the latest event from earlier blocks on each block's last row, then propagate it to the rest of the block.
    boundary_window = Window.partitionBy(key, _lane("_next IS NULL")).orderBy("_block")
    carryover = F.last("latest", ignorenulls=True).over(
        boundary_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    propagated = F.first("_inherited", ignorenulls=True).over(
        Window.partitionBy(key, "_block")
    )
    return (
        filled.filter("NOT _announces OR _next IS NULL")
        .withColumn("_inherited", carryover)
        .withColumn("latest", F.coalesce("latest", propagated))
        .filter("NOT _announces")
        .select(*df.columns, "latest")
    )


def find_runs(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreaker: str,
    state_col: str,
    sums: Mapping[str, str],
) -> DataFrame:
    """Find each key's maximal runs of consecutive rows with the same ``state_col`` (gaps and islands).

    ``state_col`` must not be null. Returns ``key``, ``state_col``, first_time, first_tie, last_time,
    length and is_last, plus a total for each entry of ``sums``, which maps output names to input columns.
    """
    block_window = Window.partitionBy(key, "_block").orderBy(time_col, tiebreaker)
    same_state = F.lag(state_col).over(block_window).eqNullSafe(F.col(state_col))
    partial_runs = (
        _with_block_id(df, key, time_col, tiebreaker)
        .withColumns(
            {"_opens": ~same_state, "_next": F.lead(time_col).over(block_window)}
        )
        .withColumn("_piece", F.count_if("_opens").over(block_window))
        .groupBy(key, "_block", "_piece", state_col)
        .agg(
            F.expr(f"min({time_col}) AS first_time"),
            F.expr(f"min({tiebreaker}) FILTER (WHERE _opens) AS first_tie"),
            F.expr(f"max({time_col}) AS last_time"),
            F.expr("count(*) AS length"),
            F.expr("_piece = 1 OR any(_next IS NULL) AS _at_edge"),
            *(F.expr(f"sum({column}) AS {name}") for name, column in sums.items()),
        )
    )
    # Only a block's first partial run can continue an earlier one: the last partial run of the previous block.
    boundary_window = Window.partitionBy(key, "_lane").orderBy("_block", "_piece")
    continues_run = F.expr("_piece = 1") & F.lag(state_col).over(
        boundary_window
    ).eqNullSafe(F.col(state_col))
    return (
        partial_runs.withColumn("_lane", _lane("_at_edge"))
        .withColumns(
            {"_opens": ~continues_run, "_next": F.lead("_block").over(boundary_window)}
        )
        .withColumn("_run", F.count_if("_opens").over(boundary_window))
        .groupBy(key, "_lane", "_run", state_col)
        .agg(
            F.expr("min(first_time) AS first_time"),
            F.expr("min(first_tie) FILTER (WHERE _opens) AS first_tie"),
            F.expr("max(last_time) AS last_time"),
            F.expr("sum(length) AS length"),
            F.expr("any(_at_edge AND _next IS NULL) AS is_last"),
            *(F.expr(f"sum({name}) AS {name}") for name in sums),
        )
        .drop("_lane", "_run")
    )
