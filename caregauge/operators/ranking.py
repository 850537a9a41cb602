"""Row numbering and ranking without sorting a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregauge.sources.storage import materialize


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Prepend a global 1-based row number column, ordered by ``order_by``.

    Each range partition is numbered by its own task. The partition sizes (one row per shuffle
    partition) are then used to compute each partition's offset.
    """
    sorted_df = df.orderBy(*order_by).selectExpr(
        "*",
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _serial",
    )
    # Range boundaries are sampled, so materialize to give both reads below the same partitioning.
    sorted_df = materialize(sorted_df, "numbering")
    sizes = sorted_df.groupBy("_range").agg(
        F.expr("count(*) AS size"), F.expr("max(_serial) AS last_serial")
    )
    running_total = F.sum("size").over(Window.orderBy("_range"))
    offsets = sizes.select(
        "_range", (running_total - F.col("last_serial")).alias("_offset")
    )
    return sorted_df.join(F.broadcast(offsets), "_range").select(
        F.expr(f"_serial + _offset AS {output_col}"), *df.columns
    )
