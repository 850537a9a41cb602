"""CSV reading and writing with lossless round trips.

Quotes are escaped by doubling, as in RFC 4180. Null is an empty field and an empty string is ``""``,
so no string has to be reserved as a null sentinel.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregauge.sources import files

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Multiline CSV files aren't splittable, so each is read by a single task.
ROWS_PER_FILE = 250_000
_MAX_FOLDER_NAME_LENGTH = 64


def folder_name(column: str) -> Column:
    """Return a readable ASCII folder name that is unique to each value of a string column, including null and empty."""
    sanitized = F.regexp_replace(column, "[^A-Za-z0-9 -]", "_")
    is_safe_name = F.col(column).rlike(
        rf"\A[A-Za-z0-9][A-Za-z0-9 -]{{0,{_MAX_FOLDER_NAME_LENGTH}}}(?<! )\z"
    )
    name_with_hash = F.concat(
        F.substring(sanitized, 1, _MAX_FOLDER_NAME_LENGTH),
        F.lit("_"),
        F.hex(F.xxhash64(column)),
    )
    return F.when(is_safe_name, F.col(column)).otherwise(
        F.coalesce(name_with_hash, F.lit("(none)"))
    )


def write_csv(rows: DataFrame, folder: str, split_by: str, prefix: str) -> None:
    """Overwrite ``folder`` with one ``<prefix>=<value>`` partition per ``split_by`` value; files keep that column."""
    files.check_replaceable(rows.sparkSession, folder)
    writer = (
        rows.withColumn(prefix, folder_name(split_by))
        .write.mode("overwrite")
        .partitionBy(prefix)
    )
    writer.options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE, partitionOverwriteMode="static"
    ).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Recursively read all files in ``folder``, failing fast on a header or row that doesn't match ``schema``."""
    # Spark always reads an empty field as null. A random nullValue that matches no data keeps "" from becoming null too.
    options = {
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **options, recursiveFileLookup=True)
        .csv(folder)
    )
