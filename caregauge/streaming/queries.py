"""Streaming jobs over a folder of source tables.

Each job processes the data that has arrived since its last run with the same ``output``, and returns its result table.
"""

from pyspark.sql import DataFrame, SparkSession

from caregauge.sources.storage import output_folder
from caregauge.sources.tables import Site
from caregauge.streaming import answers, visits, worklist
from caregauge.streaming.feed import StreamContext, TriggerConfig


def _build_stream_context(
    spark: SparkSession, folder: str, output: str | None, name: str, pace: TriggerConfig
) -> StreamContext:
    return StreamContext(
        Site.from_folder(spark, folder),
        folder,
        output_folder(spark, output, name),
        pace,
    )


def stream_answer_extract(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append incoming questionnaire answers to a long-format table."""
    return answers.stream_answers(
        _build_stream_context(spark, folder, output, "answer_extract", pace)
    )


def stream_latest_score(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each patient's latest score and the last date on which it is valid."""
    return answers.stream_latest_scores(
        _build_stream_context(spark, folder, output, "latest_score", pace)
    )


def stream_high_score_alerts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Raise an alert on a severe score, unless the patient had one recently."""
    return answers.keep_high_score_alerts(
        _build_stream_context(spark, folder, output, "high_score_alerts", pace)
    )


def stream_daily_visits(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain counts of eligible visits and patients per clinic and day."""
    return visits.keep_daily_visits(
        _build_stream_context(spark, folder, output, "daily_visits", pace)
    )


def stream_visit_documentation(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track whether each visit's clinic record is on time, late or missing."""
    return visits.maintain_visit_documentation(
        _build_stream_context(spark, folder, output, "visit_documentation", pace)
    )


def stream_care_episodes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Group each patient's incoming visits into episodes of care."""
    return visits.maintain_care_episodes(
        _build_stream_context(spark, folder, output, "care_episodes", pace)
    )


def stream_missed_screens(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain a worklist of visits not covered by a screening, clearing them as answers arrive."""
    return worklist.maintain_missed_screens(
        _build_stream_context(spark, folder, output, "missed_screens", pace)
    )
