"""Key documents by hash to avoid shuffling their text, and join results back to the original rows.

A document table has an integer ``doc_id``, a ``text`` and any other columns. Within a job, the document
key is ``doc`` (the id) and ``version`` (a hash of the text). This key also defines document order,
so in every operator:

- a row with a null id is a regular document that sorts after all non-null ids;
- rows with the same id and different texts are distinct documents;
- rows with the same id and text are one document, and get the same result;
- other columns are never read, but are overwritten by result columns of the same name.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregauge.operators.bloom import bloom_prefilter

DOCUMENT_KEY = ["doc", "version"]
# The two halves of the 128-bit content hash used to detect exact duplicates.
DIGEST_KEY = ["digest", "check"]
_NULL_ID_SENTINEL = 2**63 - 1


def fill_null_id(id_col: str) -> Column:
    return F.coalesce(F.col(id_col).cast("long"), F.lit(_NULL_ID_SENTINEL))


def restore_null_id(min_id: Column, id_col: str) -> Column:
    """Undo ``fill_null_id`` for the minimum id of the row's group, falling back to the row's own id."""
    return F.when(min_id != _NULL_ID_SENTINEL, min_id).otherwise(F.col(id_col))


def digest_columns(col_name: str) -> list[Column]:
    return [
        F.xxhash64(col_name).alias("digest"),
        F.xxhash64(F.lit(1), col_name).alias("check"),
    ]


def _document_key_columns() -> list[Column]:
    return [
        fill_null_id("doc_id").alias("doc"),
        F.xxhash64(F.col("text").cast("string")).alias("version"),
    ]


def select_keyed_text(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc``, ``version``, ``text`` and any ``extra_cols``."""
    return documents.select(
        *_document_key_columns(),
        F.col("text").cast("string").alias("text"),
        *extra_cols
    )


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select ``doc`` and ``version``, nesting all input columns in a ``row`` struct to avoid name collisions."""
    return documents.select(*_document_key_columns(), F.struct("*").alias("row"))


def take_document_keys(batch: pa.RecordBatch, rows: np.ndarray) -> dict[str, pa.Array]:
    return {name: batch[name].take(rows) for name in DOCUMENT_KEY}


def join_document_text(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Join ``text`` to materialized ``requests`` (at most one per document). A Bloom filter reduces the shuffle."""
    texts = bloom_prefilter(
        select_keyed_text(documents), requests, "doc", count=requests.count()
    )
    return texts.join(requests.hint("shuffle_hash"), DOCUMENT_KEY)


def apply_findings(
    documents: DataFrame, findings: DataFrame, **results: Column
) -> DataFrame:
    """Left join ``findings`` to ``documents`` and add ``results``, computed from ``text`` and the joined columns."""
    rows = select_keyed_rows(documents).join(
        findings.hint("shuffle_hash"), DOCUMENT_KEY, "left"
    )
    rows = rows.withColumn("text", F.expr("string(row.text)"))
    columns = {
        name.lower(): F.col("row")[name].alias(name) for name in documents.columns
    }
    return rows.select(
        *(
            columns | {name: result.alias(name) for name, result in results.items()}
        ).values()
    )


def filter_nonblank_documents(documents: DataFrame) -> DataFrame:
    """Drop documents whose text is null, empty or only ASCII whitespace."""
    # Predicate pushdown would move a plain filter below the upstream text transformation, evaluating it twice.
    is_nonblank = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return documents.select(
        F.explode(F.when(is_nonblank, F.array(F.struct("*")))).alias("row")
    ).select("row.*")
