"""Small corpora, all made up for the tests, and the plain tools with which their results are worked out."""

import random
import re
from collections.abc import Callable, Hashable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

# Plausible input column names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "doc",
    "version",
    "row",
    "key",
    "size",
    "digest",
    "spans",
    "removed",
    "length",
    "count",
    "odd.name",
)


def table(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    pa_schema = to_arrow_schema(DataType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS))


def corpus(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition documents DataFrame that includes ``CLASHING_COLUMNS``."""
    return with_clashing_columns(
        table(spark, "doc_id long, text string", rows)
    ).repartition(3)


def records(result: DataFrame) -> list[dict]:
    return result.toArrow().to_pylist()


def by_id(result: DataFrame, key: str = "doc_id") -> dict[int | None, dict]:
    """Collect rows into a dict keyed by ID, asserting that rows with the same ID are equal."""
    rows = records(result)
    rows_by_id = {row[key]: row for row in rows}
    assert all(rows_by_id[row[key]] == row for row in rows)
    return rows_by_id


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(seed: Hashable, num_words: int) -> str:
    """Generate deterministic random words that are unlikely to overlap with those of another seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghéñ", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_word(text: str, index: int, replacement: str = "changed") -> str:
    words = text.split(" ")
    words[index] = replacement
    return " ".join(words)


def brute_force_components[T](
    items: Sequence[T], has_edge: Callable[[T, T], bool]
) -> list[int]:
    """Label each item with the lowest index in its connected component by comparing all pairs."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and has_edge(items[i], items[j]):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels
