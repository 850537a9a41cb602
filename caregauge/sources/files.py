"""File system operations that Spark's readers and writers don't provide.

They use the Hadoop FileSystem API, so paths can point to any storage that the cluster can access.
"""

import json
import uuid
from collections.abc import Collection, Mapping
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of all entries directly inside ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path) or not len(statuses := fs.listStatus(hadoop_path)):
        return []
    # Fetch all paths as a single "{path,path}" string; one JVM call per entry takes seconds for thousands of entries.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return sorted(
        f",{joined_paths[1:-1]}".split(
            f",{paths[0].getParent().toString().rstrip('/')}/"
        )[1:]
    )


def stat_files(
    spark: SparkSession, paths: Collection[str]
) -> list[tuple[str, int, int]]:
    """Return the path, size and modification time of each file that exists, using one listing per folder."""
    requested_paths, file_stats = set(paths), []
    for folder in {path.rpartition("/")[0] for path in paths}:
        fs, hadoop_path = _resolve(
            spark, next(iter(paths)) if len(paths) == 1 else folder
        )
        for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
            if (path := f"{folder}/{status.getPath().getName()}") in requested_paths:
                file_stats.append((path, status.getLen(), status.getModificationTime()))
    return sorted(file_stats)


def make_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` and return its fully qualified path. Raise ``FileExistsError`` if it isn't empty."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    if len(fs.listStatus(hadoop_path)):
        raise FileExistsError(f"{folder} is not empty and is left as it is")
    return fs.makeQualified(hadoop_path).toString()


def check_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if ``folder`` contains anything other than Spark table output."""
    fs, hadoop_path = _resolve(spark, folder)
    if fs.exists(hadoop_path):
        spark_outputs = fs.globStatus(hadoop_path.suffix("/{part-*,_*,.*,*=*}"))
        if len(spark_outputs) < len(fs.listStatus(hadoop_path)):
            raise FileExistsError(
                f"{folder} holds other files than an earlier result and is left as it is"
            )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def create_exclusively(spark: SparkSession, path: str, text: str) -> bool:
    """Write a file unless it exists, and return whether it was written. Only one concurrent writer succeeds.

    This holds on local file systems, HDFS, and object stores whose connector is configured for conditional creates.
    """
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    try:
        if fs.getUri().getScheme() == "file":
            # Hadoop's local file system uses a non-atomic check-then-create.
            file = open(fs.makeQualified(hadoop_path).toUri().getPath(), "xb")
        else:
            file = fs.create(hadoop_path, False)
    except (FileExistsError, Py4JJavaError):
        if fs.exists(hadoop_path):
            return False
        raise
    with closing(file):
        file.write(text.encode())
    return True


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the write to ``folder`` was committed."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Create the success marker in ``folder``, unless Spark's committer already has."""
    fs, marker_path = _resolve(spark, f"{folder}/{_SUCCESS_MARKER}")
    fs.createNewFile(marker_path)


def write_note(spark: SparkSession, folder: str, name: str, note: Mapping) -> None:
    """Write JSON metadata to a committed table's folder. ``name`` must start with an underscore so readers skip it."""
    write_text(spark, f"{folder}/{name}", json.dumps(note))


def read_metadata(spark: SparkSession, folder: str, name: str) -> dict | None:
    """Return a table's JSON metadata, or None unless both the table and the metadata file were fully written."""
    if not is_committed(spark, folder) or not exists(spark, f"{folder}/{name}"):
        return None
    try:
        return json.loads(read_text(spark, f"{folder}/{name}"))
    except json.JSONDecodeError:
        return None


class TemporaryFolder:
    """A new, randomly named folder that is deleted no later than application exit, unless ``keep`` is called.

    These folders are the only paths that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve(spark, self.path)
        if self._system.exists(self._location) or not self._system.mkdirs(
            self._location
        ):
            raise OSError(f"cannot create the new folder {self.path}")
        self._system.deleteOnExit(self._location)

    def keep(self) -> None:
        self._system.cancelDeleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
