"""Helpers for writing tables and materializing intermediate results so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from caregauge.session import is_local
from caregauge.sources import files


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder that the session names in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="caregauge-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a new temporary folder under the checkpoint folder. It lasts until the application ends."""
    return files.TemporaryFolder(spark, checkpoint_folder(spark), name).path


def output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Return the subfolder ``name`` of ``output``, which can be overwritten without affecting its siblings.

    Without ``output``, results are kept only until the application ends.
    """
    return f"{(output or scratch_folder(spark, 'output')).rstrip('/')}/{name}"


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the Parquet table in ``folder`` with ``rows``, and return a DataFrame over the written files."""
    files.check_replaceable(rows.sparkSession, folder)
    rows.write.mode("overwrite").parquet(folder)
    files.mark_committed(rows.sparkSession, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_folders(
    rows: DataFrame,
    folder: str,
    split_by: Sequence[str],
    order: Sequence[str],
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Overwrite the Parquet table in ``folder`` with ``rows``, partitioned by ``split_by``.

    Each partition gets a file count suited to its size, with files sorted by ``order``. ``finish`` runs after the shuffle.
    """
    files.check_replaceable(rows.sparkSession, folder)
    sorted_df = finish(rows.hint("rebalance", *split_by)).sortWithinPartitions(
        *split_by, *order
    )
    sorted_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(*split_by).parquet(folder)
    files.mark_committed(rows.sparkSession, folder)


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Eagerly write ``rows`` to a scratch folder so that several consumers can reuse the result.

    Unlike a cache, the written table survives executor loss, truncates the lineage, and
    gives each consumer column pruning and predicate pushdown.
    """
    return write_table(rows, scratch_folder(rows.sparkSession, name))


@contextmanager
def held(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the block exits. Intended for long-running jobs."""
    folder = files.TemporaryFolder(
        rows.sparkSession, checkpoint_folder(rows.sparkSession), name
    )
    try:
        yield write_table(rows, folder.path)
    finally:
        folder.remove()
