"""Load raw extracts into curated tables and quarantine every rejected row.

Each source table is scanned once, and all row counts are collected during the load. Child rows inherit two attributes
from their visit: the patient, used for validation, and the admission date range, used for partitioning.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.operators.joins import distinct_keys
from caregauge.session import run_concurrently, setting
from caregauge.sources import files
from caregauge.sources.admission_ranges import (
    RANGE_COLUMNS,
    choose_range_count,
    with_ranges,
)
from caregauge.sources.editions import next_edition
from caregauge.sources.schemas import PARENTS, TABLES, to_ddl
from caregauge.sources.storage import materialize, write_folders, write_table
from caregauge.sources.tables import POLICY_FILE, Site, SourceError, table_path
from caregauge.sources.tallies import RowCounter

REJECTION_REASONS = ("repeat", "no_parent", "wrong_patient")
# Within each range, sort by the columns that audits filter on to enable Parquet data skipping.
_SORT_COLUMNS = {
    "visits": ("type_code", "admit_ts"),
    "clinical_documents": ("document_name", "visit_id"),
    "observation_entries": ("item_id", "document_id"),
    "list_values": ("entry_id",),
    "text_observations": ("observation_id",),
}
_COPIES_PER_ARRAY = 10_000


def _count_duplicates(rows: DataFrame, name: str) -> DataFrame:
    return materialize(
        rows.groupBy(*rows.columns).agg(F.expr("count(*) AS copies")), name
    )


def _get_parent_attributes(parents: DataFrame, join_key: str) -> DataFrame:
    """Return the visit's patient (``owner``) and admission range for each ``join_key`` of the loaded parents."""
    loaded = parents.filter(f"outcome = 'loaded' AND {join_key} IS NOT NULL")
    if join_key != "observation_id":
        return loaded.select(join_key, "owner", *RANGE_COLUMNS)
    # A text observation may be shared across patients and ranges. It then gets a null range, which every audit reads.
    range_aggs = (
        F.expr(f"if(min({bound}) = max({bound}), min({bound}), NULL) AS {bound}")
        for bound in RANGE_COLUMNS
    )
    return distinct_keys(
        loaded.groupBy(join_key).agg(*range_aggs), join_key, *RANGE_COLUMNS
    )


def _classify_rows(rows: DataFrame, parents: DataFrame, join_key: str) -> DataFrame:
    outcome = f"""CASE
        WHEN has_parent IS NULL THEN 'no_parent'
        WHEN {"patient_id = owner" if "patient_id" in rows.columns else "true"} THEN 'loaded'
        ELSE 'wrong_patient'
    END"""
    joined = rows.join(
        _get_parent_attributes(parents, join_key).withColumn("has_parent", F.lit(True)),
        join_key,
        "left",
    )
    return joined.withColumn("outcome", F.expr(outcome)).drop("has_parent")


def _classify_tables(
    site: Site, scanned: dict[str, RowCounter], ranges: int | None
) -> dict[str, DataFrame]:
    """Return each table's distinct rows, with their count in ``copies`` and the first occurrence's ``outcome``."""
    visits = _count_duplicates(scanned["visits"].of(site["visits"]), "visits")
    visits = with_ranges(
        visits,
        choose_range_count(scanned["visits"]["rows"]) if ranges is None else ranges,
    )
    classified = {
        "visits": visits.selectExpr("*", "'loaded' AS outcome", "patient_id AS owner")
    }
    # Duplicates share a join key, so the join's shuffle also colocates them, unless it has to split a skewed key.
    with setting(site.spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "true"):
        for name, (parent, join_key) in PARENTS.items():
            classified[name] = _count_duplicates(
                _classify_rows(
                    scanned[name].of(site[name]), classified[parent], join_key
                ),
                name,
            )
    return classified


def _split_duplicates(judged: DataFrame) -> DataFrame:
    duplicates = judged.filter("copies > 1").withColumns(
        {"outcome": F.lit("repeat"), "copies": F.col("copies") - 1}
    )
    return judged.withColumn("copies", F.lit(1).cast("long")).union(duplicates)


def _every_copy(rows: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows, numbered from 1 in ``copy``. Uses two steps to keep the arrays small."""
    chunks = rows.selectExpr(
        "*", f"explode(sequence(1L, copies, {_COPIES_PER_ARRAY})) AS run"
    )
    return chunks.selectExpr(
        "*",
        f"explode(sequence(run, least(run + {_COPIES_PER_ARRAY - 1}, copies))) AS copy",
    )


def _build_outcome_counter(*outcomes: str) -> RowCounter:
    filters = {outcome: f"outcome = '{outcome}'" for outcome in outcomes}
    distinct_filters = {
        f"distinct_{outcome}": f"{condition} AND copy = 1"
        for outcome, condition in filters.items()
    }
    return RowCounter(**filters, **distinct_filters)


def _store(
    site: Site, name: str, judged: DataFrame, scanned: RowCounter, edition: str
) -> list[dict]:
    """Write a table and its quarantine, reconcile row counts with the source, and return the counts by outcome."""
    columns = list(TABLES[name])
    path = table_path(edition, name)
    # List values have no id, so identical rows aren't necessarily duplicates.
    rows = _every_copy(judged if name == "list_values" else _split_duplicates(judged))
    loaded_counter = _build_outcome_counter("loaded")
    rejected_counter = _build_outcome_counter(*REJECTION_REASONS)
    loaded = rows.filter("outcome = 'loaded'").select(
        *columns, *RANGE_COLUMNS, "outcome", "copy"
    )
    write_folders(
        loaded,
        path,
        RANGE_COLUMNS,
        _SORT_COLUMNS[name],
        lambda df: loaded_counter.of(df).drop("outcome", "copy"),
    )
    if not loaded_counter["loaded"]:
        write_table(judged.select(*columns).limit(0), path)
    quarantine = rejected_counter.of(rows.filter("outcome <> 'loaded'")).select(
        *columns, "outcome"
    )
    quarantine = write_table(quarantine, f"{edition}/quarantine/{name}")

    counts = [
        dict(
            table_name=name,
            outcome=outcome,
            row_count=counter[outcome],
            distinct_rows=counter[f"distinct_{outcome}"],
        )
        for outcome, counter in (
            dict.fromkeys(REJECTION_REASONS, rejected_counter)
            | {"loaded": loaded_counter}
        ).items()
    ]
    rows_written = (
        site.spark.read.schema(to_ddl(TABLES[name]))
        .parquet(path)
        .select()
        .union(quarantine.select())
        .count()
    )
    # Task retries inflate the scan's row count, so only recounting the source can confirm data loss.
    is_complete = rows_written == scanned["rows"] or rows_written == site[name].count()
    if not is_complete or rows_written != sum(count["row_count"] for count in counts):
        raise SourceError(
            f"table {name}: the loaded and quarantined rows don't add up to the input"
        )
    return counts


def load_curated(site: Site, folder: str, ranges: int | None = None) -> DataFrame:
    """Publish a data folder without duplicate, orphaned or wrong-patient rows, and return counts by table and outcome.

    A row is orphaned if its parent wasn't loaded, so rejections cascade to all descendants. The five tables are
    partitioned into ``ranges`` admission date ranges, by default a number based on the visit count. Audits read
    the folder's ``current_snapshot``, which changes only after every table is written and reconciled.
    """
    site.open(*TABLES)
    scan_counters = {name: RowCounter(rows="true") for name in _SORT_COLUMNS}
    with next_edition(site.spark, folder) as snapshot:
        classified = _classify_tables(site, scan_counters, ranges)
        load_jobs = [
            partial(_store, site, name, df, scan_counters[name], snapshot)
            for name, df in classified.items()
        ]
        copy_jobs = [
            partial(write_table, site[name], table_path(snapshot, name))
            for name in TABLES
            if name not in classified
        ]
        counts = [
            count
            for result in run_concurrently(site.spark, load_jobs + copy_jobs)[
                : len(load_jobs)
            ]
            for count in result
        ]
        files.write_text(site.spark, f"{snapshot}/{POLICY_FILE}", site.policy.to_json())
        return write_table(
            site.spark.createDataFrame(pa.Table.from_pylist(counts)).coalesce(1),
            f"{snapshot}/counts",
        )
