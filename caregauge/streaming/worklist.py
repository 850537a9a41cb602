"""Streaming worklist of visits not covered by a screening."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.functions.dates import first_window_date, last_window_date
from caregauge.functions.scores import parse_numeric_answer
from caregauge.history.summary import (
    VISIT_IDS,
    is_outcome_candidate,
    get_patient_visits,
)
from caregauge.operators.calendar import merge_spans
from caregauge.operators.joins import salted_join
from caregauge.questionnaire import ATTESTED, DECLINED, NUMERIC_ITEMS, SCALE, SCORE
from caregauge.sources.schemas import to_ddl
from caregauge.sources.versioned import TOMBSTONE_COLUMN, VersionedTable
from caregauge.streaming.answers import ENTRY_KEY, entry_index, with_entries
from caregauge.streaming.feed import StreamContext

_DETAIL_COLUMNS = {
    "location_id": "bigint",
    "provider_name": "string",
    "admit_ts": "timestamp_ntz",
}
_WORKLIST_COLUMNS = {"visit_id": "bigint", "patient_id": "bigint", **_DETAIL_COLUMNS}
_OUTCOME_COLUMNS = {"score": "int", "attested": "int", "declined": "int"}


def _read_visit_events(ctx: StreamContext) -> DataFrame:
    """Union the visit stream with the list values that can determine an outcome. Only value rows have an entry_id."""
    values = (
        ctx.arriving("list_values")
        .filter(is_outcome_candidate())
        .filter("entry_id IS NOT NULL")
        .drop("created_ts")
    )
    visits = get_patient_visits(ctx.site, ctx.arriving("visits")).select(
        *_WORKLIST_COLUMNS
    )
    return visits.unionByName(values, allowMissingColumns=True)


def _extract_visit_facts(events: DataFrame, entries: VersionedTable) -> DataFrame:
    """Aggregate a micro-batch into per-visit facts. Every fact uses max, so duplicates and ordering have no effect."""
    answers = with_entries(
        events.filter("entry_id IS NOT NULL").select(*ENTRY_KEY, "value"), entries
    )
    answers = answers.withColumn("number", parse_numeric_answer()).selectExpr(
        *VISIT_IDS,
        f"if(item = '{SCORE}' AND number BETWEEN {SCALE.low} AND {SCALE.high}, number, NULL) AS score",
        f"if(item = '{ATTESTED}', number, NULL) AS attested",
        f"if(item = '{DECLINED}' AND number = 1, number, NULL) AS declined",
    )
    visits = events.filter("entry_id IS NULL").select(*_WORKLIST_COLUMNS)
    return _merge_visit_facts(visits.unionByName(answers, allowMissingColumns=True))


def _merge_visit_facts(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*VISIT_IDS).agg(
        *(F.max(name).alias(name) for name in _DETAIL_COLUMNS | _OUTCOME_COLUMNS)
    )


def _build_coverage_spans(visits: DataFrame, lookback_days: int) -> DataFrame:
    """For each scored visit, return the range of dates whose lookback windows include it."""
    start = first_window_date("admit_ts")
    end = last_window_date("admit_ts", lookback_days)
    return visits.filter("score IS NOT NULL").select(
        "patient_id", start.alias("first_date"), end.alias("last_date")
    )


def _merge_coverage_spans(spans: DataFrame) -> DataFrame:
    return merge_spans(spans, "patient_id", "first_date", "last_date", "INTERVAL 1 DAY")


def _build_worklist_updates(visits: DataFrame, coverage: DataFrame) -> DataFrame:
    """Build worklist rows for ``visits``, marking ``excused`` or covered visits as tombstones."""
    by_patient = coverage.join(
        visits.select("patient_id").distinct(), "patient_id", "left_semi"
    ).groupBy("patient_id")
    patient_spans = by_patient.agg(
        F.expr("collect_list((first_date, last_date)) AS stretches")
    )
    is_covered = "exists(stretches, stretch -> to_date(admit_ts) BETWEEN stretch.first_date AND stretch.last_date)"
    joined = salted_join(
        visits, patient_spans, ["patient_id"], "left", spread_by=["visit_id"]
    )
    return joined.selectExpr(
        *_WORKLIST_COLUMNS, f"excused OR {is_covered} AS {TOMBSTONE_COLUMN}"
    )


def maintain_missed_screens(ctx: StreamContext) -> DataFrame:
    """Maintain the worklist of visits that are neither attested nor declined and have no score in their lookback window.

    Two state tables back the worklist. One holds per-visit facts and buffers answers that arrive before their
    visit. The other holds the date ranges covered by each patient's scores, a few per year. Each micro-batch
    evaluates the changed visits and the existing worklist visits of patients with a new score.
    """
    entries = entry_index(ctx, NUMERIC_ITEMS)
    facts = ctx.table(
        "facts", to_ddl(_WORKLIST_COLUMNS | _OUTCOME_COLUMNS), ["visit_id"]
    )
    worklist = ctx.table(
        "worklist", to_ddl(_WORKLIST_COLUMNS), ["visit_id"], bucket_by=["patient_id"]
    )
    coverage = ctx.table(
        "coverage", "patient_id bigint, first_date date, last_date date", ["patient_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed = facts.combine(
            _extract_visit_facts(batch_df, entries), batch_id, _merge_visit_facts
        ).filter("admit_ts IS NOT NULL")
        new_spans = _build_coverage_spans(changed, ctx.site.policy.lookback_days)
        coverage.combine(new_spans.distinct(), batch_id, _merge_coverage_spans)

        scored_patients = new_spans.select("patient_id").distinct()
        open_visits = worklist.read(before=batch_id, near=scored_patients).join(
            changed, "visit_id", "left_anti"
        )
        affected_visits = salted_join(
            open_visits,
            scored_patients,
            ["patient_id"],
            "left_semi",
            spread_by=["visit_id"],
        )
        visits = changed.selectExpr(
            *_WORKLIST_COLUMNS, "attested = 1 OR declined = 1 AS excused"
        )
        visits = visits.unionByName(affected_visits.withColumn("excused", F.lit(False)))
        worklist.commit(
            _build_worklist_updates(
                visits, coverage.read(near=changed.select("patient_id"))
            ),
            batch_id,
        )

    ctx.run(_read_visit_events(ctx), process_batch)
    return worklist.read()
