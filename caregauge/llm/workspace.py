"""Intermediate table storage for multi-pass jobs."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from caregauge.session import setting
from caregauge.sources.storage import held

type Store = Callable[[DataFrame, str], DataFrame]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a named table to the shared checkpoint directory. Tables are deleted on exit.

    Each pass reads from materialized tables, so losing an executor only reruns tasks of the current pass, and
    shuffle files are cleaned up as soon as their pass completes.
    """
    with (
        setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        ExitStack() as stack,
    ):
        yield lambda df, name: stack.enter_context(held(df, name))
