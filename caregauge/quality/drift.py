"""Drift detection for the source codes that the audit filters on.

The audit filters by clinic, visit type, status, document name and item. If the source renames one of these values,
the audit silently matches fewer rows. To catch this, each month's distribution is compared with the preceding months.
"""

import logging
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.functions.text import fold
from caregauge.sources.storage import materialize, write_table
from caregauge.sources.tables import Site
from caregauge.sources.tallies import RowCounter

log = logging.getLogger(__name__)

MONITORED_COLUMNS = {
    "visits": ("location_id", "type_code", "visit_status", "arc_type"),
    "clinical_documents": ("document_name", "arc_type"),
    "observation_entries": ("item_id",),
}
_MONTH_KEY = ["table_name", "column_name", "source_month"]


def value_counts(site: Site) -> DataFrame:
    """Count distinct rows per monitored column, month and ``value``, with values normalized as text."""
    site.open(*MONITORED_COLUMNS)

    def select_with_month(
        table: str, id_column: str, timestamp_column: str
    ) -> DataFrame:
        df = site[table].filter(f"{timestamp_column} IS NOT NULL")
        return df.selectExpr(
            id_column,
            *MONITORED_COLUMNS[table],
            f"trunc(to_date({timestamp_column}), 'month') AS source_month",
        ).distinct()

    def count_values(table: str, df: DataFrame) -> DataFrame:
        normalized = df.select(
            "source_month",
            *(fold(F.col(c).cast("string")).alias(c) for c in MONITORED_COLUMNS[table]),
        )
        values = normalized.unpivot(
            "source_month", list(MONITORED_COLUMNS[table]), "column_name", "value"
        )
        return (
            values.withColumn("table_name", F.lit(table))
            .groupBy(*_MONTH_KEY, "value")
            .count()
        )

    documents = select_with_month("clinical_documents", "document_id", "created_ts")
    entries = (
        site["observation_entries"]
        .select("entry_id", "document_id", "item_id")
        .distinct()
    )
    dated_tables = (
        select_with_month("visits", "visit_id", "admit_ts"),
        documents,
        entries.join(documents, "document_id"),
    )
    return reduce(DataFrame.union, map(count_values, MONITORED_COLUMNS, dated_tables))


def compare_to_baseline(counts: DataFrame, baseline_months: int) -> DataFrame:
    """Return per-value ``in_month`` and ``in_baseline`` counts and their totals, from materialized ``value_counts``."""
    month_bounds = counts.groupBy("table_name").agg(
        F.min("source_month").alias("first"), F.max("source_month").alias("last")
    )
    comparison = (
        counts.withColumn("later", F.expr(f"explode(sequence(0, {baseline_months}))"))
        .withColumn("source_month", F.add_months("source_month", F.col("later")))
        .groupBy(*_MONTH_KEY, "value")
        .agg(
            F.expr("sum(if(later = 0, count, 0)) AS in_month"),
            F.expr("sum(if(later > 0, count, 0)) AS in_baseline"),
        )
        .join(F.broadcast(month_bounds), "table_name")
        .filter("source_month > first AND source_month <= last")
        .drop("first", "last")
    )
    totals = F.expr("sum(in_month) AS row_count"), F.expr(
        "sum(in_baseline) AS baseline_rows"
    )
    return comparison.join(comparison.groupBy(*_MONTH_KEY).agg(*totals), _MONTH_KEY)


def monthly_drift(comparison: DataFrame, threshold: float) -> DataFrame:
    """Compute the total variation ``distance`` from ``compare_to_baseline`` output and flag months over the threshold.

    The threshold check uses integer arithmetic, so rounding never flags a distance exactly at the threshold.
    """
    threshold_ratio = Fraction(str(threshold)).limit_denominator(10**9)
    abs_diff_sql = "abs(cast(in_month AS decimal(19)) * baseline_rows - cast(in_baseline AS decimal(19)) * row_count)"
    denominator_sql = "nullif(2 * cast(row_count AS decimal(19)) * baseline_rows, 0)"
    monthly_stats = comparison.groupBy(*_MONTH_KEY, "row_count", "baseline_rows").agg(
        F.expr("count_if(in_baseline = 0) AS new_values"),
        F.expr("count_if(in_month = 0) AS lost_values"),
        F.expr(f"sum({abs_diff_sql}) AS apart"),
    )
    return monthly_stats.selectExpr(
        "* EXCEPT (apart)",
        f"double(apart) / double({denominator_sql}) AS distance",
        f"if(apart * {threshold_ratio.denominator} <= {denominator_sql} * {threshold_ratio.numerator}, 0, 1) AS drifted",
    )


def monitor_drift(
    site: Site, folder: str, baseline_months: int, threshold: float
) -> DataFrame:
    """Return each monitored column's monthly drift against the preceding ``baseline_months``.

    An empty month or baseline counts as drift. The table in ``folder`` is overwritten with the warnings: all values
    from drifted months and every new or lost value, each with its share of the month and of the baseline.
    """
    if baseline_months < 1 or not 0 <= threshold <= 1:
        raise ValueError(
            "the baseline needs at least one month, and the threshold must be a share"
        )
    comparison = materialize(
        compare_to_baseline(materialize(value_counts(site), "counts"), baseline_months),
        "values",
    )
    drift_by_month = monthly_drift(comparison, threshold)
    warnings = comparison.join(
        drift_by_month.select(*_MONTH_KEY, "drifted"), _MONTH_KEY
    ).selectExpr(
        *_MONTH_KEY,
        "value",
        "CASE WHEN in_baseline = 0 THEN 'new' WHEN in_month = 0 THEN 'lost' ELSE 'kept' END AS change",
        "try_divide(in_month, row_count) AS month_share",
        "try_divide(in_baseline, baseline_rows) AS baseline_share",
        "drifted",
    )
    counter = RowCounter(
        new="change = 'new'", lost="change = 'lost'", drifted="drifted = 1"
    )
    write_table(counter.of(warnings.filter("drifted = 1 OR change <> 'kept'")), folder)
    if any(warning_counts := [counter["new"], counter["lost"], counter["drifted"]]):
        log.warning(
            "%d values are new, %d lost, and %d in months that drifted; see %s",
            *warning_counts,
            folder,
        )
    return drift_by_month
