"""Streaming tables updated incrementally from visits and clinical documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.audit.answers import filter_clinic_records
from caregauge.audit.cohort import filter_eligible_visits
from caregauge.operators.calendar import merge_spans
from caregauge.streaming.feed import StreamContext

# Rows arrive roughly in event-time order, so a micro-batch touches few date buckets but would touch every ID bucket.
_BY_DAY = ["to_date(admit_ts)"]


def _read_visit_stream(ctx: StreamContext) -> DataFrame:
    return filter_eligible_visits(ctx.site, ctx.arriving("visits")).filter(
        "admit_ts IS NOT NULL"
    )


def keep_daily_visits(ctx: StreamContext) -> DataFrame:
    """Maintain distinct counts of eligible visits and patients per clinic and day.

    Distinct counts are not additive across micro-batches, so each row is unpivoted into a visit ID and a
    patient ID. These are deduplicated against stored state, and only the new ones are counted.
    """
    keys = ["location_id", "admit_date"]
    table = ctx.table(
        "daily_visits",
        "location_id bigint, admit_date date, visit_count bigint, patients bigint",
        keys,
    )
    entity_ids = _read_visit_stream(ctx).selectExpr(
        "location_id",
        "to_date(admit_ts) AS admit_date",
        "stack(2, true, visit_id, false, patient_id) AS (is_visit, id)",
    )
    id_schema = "location_id bigint, admit_date date, is_visit boolean, id bigint"
    dedup_state = ctx.table("seen", id_schema, entity_ids.columns, bucket_by=keys)

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*keys).agg(
            F.expr("sum(visit_count) AS visit_count"),
            F.expr("sum(patients) AS patients"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = dedup_state.add_new(batch_df, batch_id).selectExpr(
            *keys, "int(is_visit) AS visit_count", "int(NOT is_visit) AS patients"
        )
        table.combine(sum_counts(increments), batch_id, sum_counts)

    ctx.run(entity_ids.filter("id IS NOT NULL"), process_batch)
    return table.read()


def maintain_visit_documentation(ctx: StreamContext) -> DataFrame:
    """Maintain the clinic record status of each eligible visit: on time, late or missing.

    Both streams are aggregated into a state table per visit and patient. Unlike a stream-stream outer
    join, this needs no watermark: a record stays in state indefinitely until its visit arrives.
    """
    fact_schema = "location_id bigint, admit_ts timestamp_ntz, record_count bigint, first_record_ts timestamp_ntz"
    table = ctx.table(
        "documentation",
        f"visit_id bigint, {fact_schema}, status string",
        ["visit_id"],
        _BY_DAY,
    )
    visit_state = ctx.table(
        "tallies", f"visit_id bigint, patient_id bigint, {fact_schema}", ["visit_id"]
    )
    visits = _read_visit_stream(ctx).select(
        "visit_id", "patient_id", "location_id", "admit_ts"
    )
    records = (
        filter_clinic_records(ctx.site, ctx.arriving("clinical_documents"))
        .filter("visit_id IS NOT NULL AND patient_id IS NOT NULL")
        .selectExpr(
            "document_id", "visit_id", "patient_id", "created_ts AS first_record_ts"
        )
    )
    dedup_state = ctx.table(
        "seen",
        records.schema.toDDL(),
        ["document_id"],
        bucket_by=["to_date(first_record_ts)"],
    )
    status_expr = """CASE
        WHEN record_count = 0 THEN 'missing'
        WHEN first_record_ts <= cast(date_add(to_date(admit_ts), 1) AS timestamp_ntz) THEN 'on_time'
        ELSE 'late'
    END AS status"""

    def aggregate_visits(df: DataFrame) -> DataFrame:
        return df.groupBy("visit_id", "patient_id").agg(
            F.expr("max(location_id) AS location_id"),
            F.expr("max(admit_ts) AS admit_ts"),
            F.expr("coalesce(sum(record_count), 0) AS record_count"),
            F.expr("min(first_record_ts) AS first_record_ts"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_records = dedup_state.add_new(
            batch_df.filter("document_id IS NOT NULL").select(*records.columns),
            batch_id,
        )
        events = batch_df.filter("document_id IS NULL").unionByName(
            new_records.selectExpr("*", "1L AS record_count"), allowMissingColumns=True
        )
        changed = visit_state.combine(
            aggregate_visits(events), batch_id, aggregate_visits
        ).filter("admit_ts IS NOT NULL")
        table.commit(changed.selectExpr("* EXCEPT (patient_id)", status_expr), batch_id)

    ctx.run(visits.unionByName(records, allowMissingColumns=True), process_batch)
    return table.read()


def maintain_care_episodes(ctx: StreamContext) -> DataFrame:
    """Sessionize each patient's visits into care episodes, split on gaps longer than the lookback period.

    New visits are aggregated per patient and day and merged with that patient's stored episodes, so
    a late-arriving visit can merge two existing episodes.
    """
    schema = "patient_id bigint, first_admit_ts timestamp_ntz, last_admit_ts timestamp_ntz, visit_count bigint"
    table = ctx.table("episodes", schema, ["patient_id"])
    dedup_state = ctx.table(
        "seen",
        "visit_id bigint, patient_id bigint, admit_ts timestamp_ntz",
        ["visit_id"],
        _BY_DAY,
    )
    max_gap = f"INTERVAL {ctx.site.policy.lookback_days} DAY"

    def merge_episodes(spans: DataFrame) -> DataFrame:
        total_visits = F.expr("sum(visit_count) AS visit_count")
        return merge_spans(
            spans,
            "patient_id",
            "first_admit_ts",
            "last_admit_ts",
            max_gap,
            total_visits,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_visits = dedup_state.add_new(batch_df, batch_id)
        daily_spans = new_visits.groupBy(
            "patient_id", F.expr("to_date(admit_ts) AS day")
        ).agg(
            F.expr("min(admit_ts) AS first_admit_ts"),
            F.expr("max(admit_ts) AS last_admit_ts"),
            F.expr("count(*) AS visit_count"),
        )
        table.combine(daily_spans.drop("day"), batch_id, merge_episodes)

    visits = (
        _read_visit_stream(ctx)
        .filter("patient_id IS NOT NULL")
        .select("visit_id", "patient_id", "admit_ts")
    )
    ctx.run(visits, process_batch)
    return table.read()
