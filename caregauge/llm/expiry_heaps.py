"""Per-cluster min-heaps, stored as sorted runs because they don't fit in memory.

This is a standard external-memory heap (Sanders, "Fast Priority Queues for Cached Memory", 2000). A push writes
its rows as a new run, with files sorted by ``cluster`` and ``expiry``. A pop reads the head of every run using a
range filter, which lets Parquet skip the remaining pages. Unpopped rows are neither shuffled nor sent to Python.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregauge.sources.files import TemporaryFolder
from caregauge.sources.storage import checkpoint_folder, write_table
from caregauge.sources.tallies import RowCounter


def _cluster_limit(limits: np.ndarray) -> Column:
    return F.lit(limits.tolist())[F.col("cluster")]


def _is_expired(limits: np.ndarray) -> Column:
    return (F.col("expiry") <= float(limits.max())) & (
        F.col("expiry") <= _cluster_limit(limits)
    )


def _is_unexpired(limits: np.ndarray) -> Column:
    return (F.col("expiry") > float(limits.min())) & (
        F.col("expiry") > _cluster_limit(limits)
    )


@dataclass
class _Run:
    """A sorted run of ``size`` rows stored in ``folder``, of which ``left`` haven't been popped."""

    folder: TemporaryFolder
    size: int
    left: int


class ExpiryHeaps:
    """Disk-backed heaps that store rows until closed. ``schema`` needs a zero-based ``cluster`` and an ``expiry``."""

    def __init__(self, spark: SparkSession, schema: str):
        self._spark = spark
        self._schema = f"{schema}, run int"
        self._runs: dict[int, _Run] = {}
        self._pushes = 0
        # Runs with an id below ``_first_whole_run`` have been popped up to the latest limits, ``_popped_to``.
        self._first_whole_run, self._popped_to = 0, None

    def close(self) -> None:
        self._discard(list(self._runs))

    def rows(self) -> DataFrame:
        return self._remaining(self._runs).drop("run")

    def stored_rows(self) -> int:
        """Return the stored row count, including popped rows. It is at most twice the number of unpopped rows."""
        return sum(run.size for run in self._runs.values())

    def push(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new run and return the stored rows."""
        return self._add_run(df.withColumn("run", F.lit(-1)))[0]

    def replace_expired(
        self, limits: np.ndarray, refresh: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, int]:
        """Pop the rows whose expiry is at most their cluster's limit, apply ``refresh``, and push the result.

        Limits must never decrease, and ``refresh`` must preserve every row and column. Returns the pushed rows,
        which stay readable until the next call, and their count.
        """
        refreshed = refresh(self._remaining(self._runs).filter(_is_expired(limits)))
        new_run_id = self._pushes
        pushed = self._add_run(refreshed)
        self._first_whole_run, self._popped_to = new_run_id, limits.copy()
        runs_to_compact = [
            run_id for run_id, run in self._runs.items() if 2 * run.left < run.size
        ]
        if any(self._runs[run_id].left for run_id in runs_to_compact):
            self._add_run(self._remaining(runs_to_compact))
        self._discard(runs_to_compact)
        return pushed

    def _remaining(self, run_ids: Iterable[int]) -> DataFrame:
        df = self._spark.read.schema(self._schema).parquet(
            *(self._runs[run_id].folder.path for run_id in run_ids)
        )
        if self._popped_to is None:
            return df
        return df.filter(
            (F.col("run") >= self._first_whole_run) | _is_unexpired(self._popped_to)
        )

    def _add_run(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Write a sorted run, counting the rows moved from each existing run during the write."""
        run_id = self._pushes
        folder = TemporaryFolder(self._spark, checkpoint_folder(self._spark), "heap")
        counter = RowCounter(
            size="true",
            **{f"from_{source_id}": f"run = {source_id}" for source_id in self._runs},
        )
        sorted_df = (
            counter.of(df)
            .withColumn("run", F.lit(run_id))
            .sortWithinPartitions("cluster", "expiry")
        )
        stored_df = write_table(sorted_df, folder.path)
        for source_id, run in self._runs.items():
            run.left -= counter[f"from_{source_id}"]
        self._runs[run_id], self._pushes = (
            _Run(folder, counter["size"], counter["size"]),
            run_id + 1,
        )
        return stored_df.drop("run"), counter["size"]

    def _discard(self, run_ids: Iterable[int]) -> None:
        for run_id in run_ids:
            self._runs.pop(run_id).folder.remove()
