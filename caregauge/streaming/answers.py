"""Tables updated incrementally from the ``list_values`` stream."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregauge.audit.answers import (
    ENTRY_TABLES,
    filter_clinic_records,
    get_item_entries,
)
from caregauge.functions.scores import is_on_scale
from caregauge.functions.text import as_number
from caregauge.operators.calendar import merge_spans
from caregauge.questionnaire import ITEMS_BY_NAME, SCALE, SCORE, SEVERE
from caregauge.sources import files
from caregauge.sources.schemas import to_ddl
from caregauge.sources.storage import write_table
from caregauge.sources.tables import Site
from caregauge.sources.versioned import VersionedTable
from caregauge.streaming.feed import StreamContext

ENTRY_KEY = ["entry_id", "patient_id"]
_RECORD_TABLES = ("clinical_documents", *ENTRY_TABLES)
_ENTRY_SCHEMA = {
    "visit_id": "bigint",
    "patient_id": "bigint",
    "admit_ts": "timestamp_ntz",
    "document_id": "bigint",
    "entry_id": "bigint",
    "item": "string",
}
_ANSWER_SCHEMA = _ENTRY_SCHEMA | {"value": "string", "created_ts": "timestamp_ntz"}


def record_entries(site: Site, items: Collection[str]) -> DataFrame:
    """Return the deduplicated entries for ``items`` on clinic records, with each record's visit_id and patient_id."""
    site.open(*_RECORD_TABLES)
    records = (
        filter_clinic_records(site)
        .select("document_id", "visit_id", "patient_id")
        .distinct()
    )
    return (
        get_item_entries(site, items)
        .select("entry_id", "document_id", "item")
        .distinct()
        .join(records, "document_id")
    )


def entry_index(context: StreamContext, items: Collection[str]) -> VersionedTable:
    """Index ``record_entries`` by entry_id, including entries whose visit hasn't arrived. admit_ts is not populated."""
    return context.index(
        "entries",
        to_ddl(_ENTRY_SCHEMA),
        "entry_id",
        _RECORD_TABLES,
        lambda site: record_entries(site, items),
    )


def _visit_entry_index(
    context: StreamContext, items: Collection[str]
) -> VersionedTable:
    """Index ``record_entries`` by entry_id, keeping those that match a visit of the same patient and adding its admit_ts."""

    def build(site: Site) -> DataFrame:
        visits = site["visits"].select("visit_id", "patient_id", "admit_ts").distinct()
        return record_entries(site, items).join(visits, ["visit_id", "patient_id"])

    return context.index(
        "entries", to_ddl(_ENTRY_SCHEMA), "entry_id", ("visits", *_RECORD_TABLES), build
    )


def with_entries(values: DataFrame, entries: VersionedTable) -> DataFrame:
    """Join a batch of values to their entries, reading only the relevant buckets and shuffling little beyond the batch."""
    return values.join(entries.read(near=values.select("entry_id").dropna()), ENTRY_KEY)


def _run_score_stream(
    context: StreamContext,
    write_batch: Callable[[DataFrame, int], object],
    lowest: int = SCALE.low,
) -> None:
    """Call ``write_batch`` with the patient_id, created_ts and score of each batch's valid scores of at least ``lowest``."""
    entries = _visit_entry_index(context, [SCORE])
    values = context.arriving("list_values").select(
        *ENTRY_KEY, "created_ts", as_number("value").alias("score")
    )
    valid_scores = values.filter(is_on_scale(F.col("score"))).filter(
        f"created_ts IS NOT NULL AND score >= {lowest}"
    )
    columns = ("patient_id", "created_ts", "score")
    context.run(
        valid_scores,
        lambda df, batch_id: write_batch(
            with_entries(df, entries).select(*columns), batch_id
        ),
    )


def stream_answers(context: StreamContext) -> DataFrame:
    """Append incoming answers on clinic records to a long-format table, with one folder per batch."""
    entries = _visit_entry_index(context, ITEMS_BY_NAME)
    values = context.arriving("list_values")
    output_path = f"{context.output}/answers"
    context.run(
        values,
        lambda df, batch_id: write_table(
            with_entries(df, entries).select(*_ANSWER_SCHEMA),
            f"{output_path}/batch={batch_id}",
        ),
    )
    spark = context.site.spark
    batch_paths = (
        f"{output_path}/{name}" for name in files.list_subfolders(spark, output_path)
    )
    return spark.read.schema(to_ddl(_ANSWER_SCHEMA)).parquet(
        *(path for path in batch_paths if files.is_committed(spark, path))
    )


def stream_latest_scores(context: StreamContext) -> DataFrame:
    """Maintain each patient's latest and highest score. Both use max, so duplicates and arrival order don't matter."""
    schema = "patient_id bigint, latest_ts timestamp_ntz, latest_score int, valid_until date, highest_score int"
    table = context.table("latest_scores", schema, ["patient_id"])

    def aggregate_scores(df: DataFrame) -> DataFrame:
        aggregates = F.expr("max(struct(latest_ts, latest_score)) AS latest"), F.expr(
            "max(highest_score) AS highest_score"
        )
        valid_until = f"date_add(to_date(latest.latest_ts), {context.site.policy.lookback_days}) AS valid_until"
        return (
            df.groupBy("patient_id")
            .agg(*aggregates)
            .selectExpr("patient_id", "latest.*", valid_until, "highest_score")
        )

    def upsert_batch(scores: DataFrame, batch_id: int) -> None:
        updates = scores.selectExpr(
            "patient_id",
            "created_ts AS latest_ts",
            "score AS latest_score",
            "score AS highest_score",
        )
        table.combine(aggregate_scores(updates), batch_id, aggregate_scores)

    _run_score_stream(context, upsert_batch)
    return table.read()


def keep_high_score_alerts(context: StreamContext) -> DataFrame:
    """Maintain an alert for each severe score with no earlier severe score in the lookback window.

    Each alert also stores the time of the last score it suppresses, so it represents a whole span of
    severe scores. New scores are merged into the patient's spans. A late-arriving score may move a
    span's start or bridge two spans, which retracts an alert.
    """
    timestamp_ddl = ", ".join(
        f"{name} timestamp_ntz" for name in ("previous_high_ts", "last_high_ts")
    )
    table = context.table(
        "alerts",
        f"patient_id bigint, alert_ts timestamp_ntz, score int, {timestamp_ddl}",
        ["patient_id"],
    )
    max_gap = f"INTERVAL {context.site.policy.lookback_days} DAY"
    first_score = F.expr("min(struct(alert_ts, -score, score)).score AS score")

    def merge_alerts(spans: DataFrame) -> DataFrame:
        merged = merge_spans(
            spans, "patient_id", "alert_ts", "last_high_ts", max_gap, first_score
        )
        previous_span_end = F.lag("last_high_ts").over(
            Window.partitionBy("patient_id").orderBy("alert_ts")
        )
        return merged.withColumn("previous_high_ts", previous_span_end)

    def upsert_batch(scores: DataFrame, batch_id: int) -> None:
        events = scores.withColumnRenamed("created_ts", "alert_ts")
        daily_spans = events.groupBy(
            "patient_id", F.expr("to_date(alert_ts) AS day")
        ).agg(
            F.expr("min(alert_ts) AS alert_ts"),
            F.expr("max(alert_ts) AS last_high_ts"),
            first_score,
        )
        table.combine(daily_spans.drop("day"), batch_id, merge_alerts)

    _run_score_stream(context, upsert_batch, lowest=SEVERE.low)
    return table.read().drop("last_high_ts")
