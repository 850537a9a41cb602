"""SCD Type 2 history of each patient's MRN, name and chart ID, updated incrementally as visits are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregauge.functions.text import fold
from caregauge.operators.joins import distinct_keys
from caregauge.operators.sequences import with_history
from caregauge.sources.storage import materialize
from caregauge.sources.versioned import VersionedTable

TRACKED_COLUMNS = ("mrn", "patient_name", "chart_id")
_TRACKED_SCHEMA = "mrn string, patient_name string, chart_id bigint"
_VALIDITY_SCHEMA = (
    "valid_from timestamp_ntz, valid_to timestamp_ntz, visit_count bigint"
)
VERSION_SCHEMA = (
    f"patient_id bigint, version int, {_TRACKED_SCHEMA}, {_VALIDITY_SCHEMA}"
)
_VERSION_KEY = ["patient_id", "version"]


def build_record_versions(visits: DataFrame) -> DataFrame:
    """Build record versions from each patient's complete, deduplicated visits.

    Nulls are forward-filled per patient. A new version starts whenever a filled value changes and is valid
    until the next version starts. Name comparison ignores case and trailing spaces.
    """
    is_version_start = F.expr("position = 1")
    for name in TRACKED_COLUMNS:
        normalize = fold if name == "patient_name" else F.col
        is_version_start |= F.isnotnull(name) & ~normalize(name).eqNullSafe(
            normalize(f"last_{name}")
        )
    starts = with_history(
        visits, "patient_id", ["admit_ts", "visit_id"], last=TRACKED_COLUMNS
    ).filter(is_version_start)
    fill_exprs = (
        f"coalesce({name}, last_{name}) AS {name}" for name in TRACKED_COLUMNS
    )
    starts = starts.selectExpr(
        "patient_id", "position AS start", "admit_ts AS valid_from", *fill_exprs
    )
    # Add a sentinel start after each patient's last visit so that the final version has an end row.
    sentinels = visits.groupBy("patient_id").agg(F.expr("count(*) + 1 AS start"))
    starts = with_history(
        starts.unionByName(sentinels, allowMissingColumns=True), "patient_id", ["start"]
    )
    ends = starts.selectExpr(
        "patient_id",
        "position - 1 AS position",
        "start AS stop",
        "valid_from AS valid_to",
    )
    return starts.join(ends, ["patient_id", "position"]).selectExpr(
        "patient_id",
        "int(position) AS version",
        *TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
        "stop - start AS visit_count",
    )


def filter_by_patients(
    table: VersionedTable, patients: DataFrame, before: int | None = None
) -> DataFrame:
    """Read the given patients' rows from a table bucketed by patient_id."""
    patient_ids = distinct_keys(patients, "patient_id")
    df = table.read(before, near=patient_ids)
    return df.join(patient_ids, "patient_id", "left_semi").select(*df.columns)


class RecordHistory:
    """Stores record versions along with their source visits, which are needed to handle late-arriving visits."""

    def __init__(self, spark: SparkSession, folder: str):
        visit_schema = f"visit_id bigint, patient_id bigint, admit_ts timestamp_ntz, {_TRACKED_SCHEMA}"
        self.visits = VersionedTable(
            spark,
            f"{folder}/visits",
            visit_schema,
            ["visit_id"],
            ["patient_id"],
            sift=True,
        )
        self.versions = VersionedTable(
            spark,
            f"{folder}/versions",
            VERSION_SCHEMA,
            _VERSION_KEY,
            bucket_by=["patient_id"],
        )

    def exists(self) -> bool:
        return self.versions.version() is not None

    def take_in(self, visits: DataFrame, table_version: int) -> DataFrame:
        """Insert new visits with a non-null patient_id and admit_ts at ``table_version``, and return them."""
        visits = visits.select(
            "visit_id", "patient_id", "admit_ts", *TRACKED_COLUMNS
        ).dropna(subset=["patient_id", "admit_ts"])
        return self.visits.add_new(visits, table_version)

    def merge(self, visits: DataFrame) -> None:
        """Ingest visits of any date and insert, update or delete the affected record versions.

        Previously ingested visits have no effect, and only the affected patients' buckets are read. Readers see
        the previous snapshot until the merge completes.
        """
        table_version = self.versions.next_version()
        new_visits = self.take_in(visits, table_version)
        new_versions = materialize(
            build_record_versions(filter_by_patients(self.visits, new_visits)),
            "versions",
        )
        self.versions.exchange(
            filter_by_patients(self.versions, new_visits), new_versions, table_version
        )

    def read(self) -> DataFrame:
        return self.versions.read()
