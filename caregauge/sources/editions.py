"""Atomic snapshot replacement of one or more tables, safe against job failures and concurrent writers.

Each run writes to its own folder and publishes it by creating the next numbered file in ``commits``.
The file system guarantees that only one run can create that file.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from caregauge.sources import files

log = logging.getLogger(__name__)


class ConcurrentWriteError(FileExistsError):
    """Raised when another run has published to the same folder since this run started."""


def _read_latest_commit(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """Return the highest version in use and the current snapshot's name. A truncated commit names no snapshot."""
    versions = sorted(
        (
            int(name)
            for name in files.names(spark, f"{folder}/commits")
            if name.isdigit()
        ),
        reverse=True,
    )
    commits = (
        files.read_text(spark, f"{folder}/commits/{version:010}")
        for version in versions
    )
    return max(versions, default=0), next(
        (commit.strip() for commit in commits if commit.endswith("\n")), None
    )


def current_snapshot(spark: SparkSession, folder: str) -> str:
    """Return the path of the most recently published snapshot."""
    if not (snapshot_name := _read_latest_commit(spark, folder)[1]):
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return f"{folder}/{snapshot_name}"


@contextmanager
def next_edition(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging subfolder for tables, which atomically becomes the ``current_snapshot`` if the block succeeds.

    Among concurrent runs, the first to finish publishes and the others raise ``ConcurrentWriteError``. A run that
    fails or hits a conflict deletes its own subfolder and leaves all others untouched.
    """
    version, base_snapshot = _read_latest_commit(spark, folder)
    staging = files.TemporaryFolder(spark, folder, f"edition-{version + 1:010}")
    try:
        yield staging.path
    except BaseException:
        staging.remove()
        raise
    staging.keep()
    commit_path = f"{folder}/commits/{version + 1:010}"
    snapshot_name = staging.path.rpartition("/")[2]
    if _read_latest_commit(spark, folder)[
        1
    ] != base_snapshot or not files.create_exclusively(
        spark, commit_path, f"{snapshot_name}\n"
    ):
        staging.remove()
        raise ConcurrentWriteError(
            f"another run has published in {folder} meanwhile; this one's tables are discarded"
        )
    log.info("published %s", staging.path)


def superseded_snapshots(spark: SparkSession, folder: str) -> list[str]:
    """List paths for a retention job: earlier snapshots, and output of killed runs that can no longer be published."""
    version, current_name = _read_latest_commit(spark, folder)
    snapshots = (
        name
        for name in files.list_subfolders(spark, folder)
        if name.startswith("edition-") and name != current_name
    )
    return [
        f"{folder}/{name}" for name in snapshots if int(name.split("-")[1]) <= version
    ]
