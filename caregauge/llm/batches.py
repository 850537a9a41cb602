"""Helpers for running NumPy and Arrow code on Spark DataFrames in batches of a few megabytes."""

import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from caregauge.session import is_local

type Columns = Mapping[str, pa.Array | np.ndarray | list]

# Processing a text batch uses roughly 20x its size in memory.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def _prepare(spark: SparkSession) -> None:
    """Set a small Arrow batch size if unset and, in local mode, add this library to the workers' PYTHONPATH."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    if is_local(spark):
        environment = spark.sparkContext.environment
        paths = [
            str(Path(__file__).resolve().parents[2]),
            *environment.get("PYTHONPATH", "").split(os.pathsep),
        ]
        environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def _to_arrow_array(
    values: Columns | pa.Array | np.ndarray | list, kind: pa.DataType
) -> pa.Array:
    if isinstance(values, Mapping):
        fields = [_to_arrow_array(values[field.name], field.type) for field in kind]
        return pa.StructArray.from_arrays(fields, fields=list(kind))
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Map each partition's non-empty Arrow batches to any number of batches matching ``schema``."""
    _prepare(rows.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in function(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_struct_array(_to_arrow_array(columns, arrow_type))
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    return map_partitions(rows, lambda batches: map(function, batches), schema)


def apply_arrow_udf(
    function: Callable[..., Columns | pa.Array], return_type: str, *inputs: Column | str
) -> Column:
    """Apply ``function`` as an Arrow UDF that receives one array per input column."""
    _prepare(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(*arrays: pa.Array) -> pa.Array:
        return _to_arrow_array(function(*arrays), arrow_type)

    return F.arrow_udf(run, return_type)(*inputs)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of the values between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
