"""Test helpers for creating small DataFrames and comparing results against DuckDB."""

import io
import math
import re
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from caregauge.session import setting
from caregauge.sources.schemas import TABLES
from tests.records import ARROW_TYPES

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        pattern = path / "**/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{pattern}', hive_partitioning = false)"
        )
    return connection


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    columns = {
        name: ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    return spark.createDataFrame(table, schema)


def collect_rows(result: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in result.toArrow().columns)))


def physical_plan(result: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain("formatted")
    return buffer.getvalue()


def count_scanned_rows(result: DataFrame, table: str = "") -> int:
    """Execute ``result`` and count the rows output by Parquet scans of ``table`` (all tables by default)."""
    with setting(result.sparkSession, "spark.sql.adaptive.enabled", "false"):
        df = result.select("*")
        df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(i)
        for i in range(leaves.size())
        if leaves.apply(i).nodeName().startswith("Scan parquet")
    ]
    table_scans = (
        scan
        for scan in scans
        if not table
        or f"/{table}.parquet" in str(scan.relation().location().rootPaths())
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in table_scans)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding."""
    extra = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)

    def sort_rows(rows: Counter) -> list[tuple]:
        return sorted(
            rows.elements(),
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )

    def is_close(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        return a == b

    extra = sort_rows(extra)
    missing = sort_rows(missing)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows for {len(expected)}: {extra[:2]} for {missing[:2]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            map(is_close, actual_row, expected_row)
        ), f"{actual_row} for {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``result`` has the schema and rows of ``sql`` run over ``data_dir``, and return the row count."""
    expected = database(data_dir).sql(sql)
    columns = [
        (name, SPARK_TYPES.get(str(dtype), str(dtype)))
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert (
        result.dtypes == columns
    ), f"{[pair for pair in zip(result.dtypes, columns) if pair[0] != pair[1]]}"
    rows = collect_rows(result)
    assert_same_rows(rows, expected.fetchall())
    return len(rows)


def assert_only_needed_files_remain(
    root_dir: str, superseded: list[str], live_dfs: Iterable[DataFrame]
) -> None:
    """Assert that versioned table files outside the superseded directories are exactly those ``live_dfs`` read."""
    data_files = Path(root_dir).rglob("bucket=*/part-*")
    remaining = {
        str(path)
        for path in data_files
        if not any(map(path.is_relative_to, superseded))
    }
    assert superseded and remaining == {
        urlparse(path).path for df in live_dfs for path in df.inputFiles()
    }


def get_shuffle_columns(plan: str) -> list[set[str]]:
    """Return the input column names of each shuffle in the output of ``physical_plan``."""
    inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in inputs]
