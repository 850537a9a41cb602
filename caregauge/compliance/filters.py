"""Measure the impact of cohort filters on the audit results."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.audit.base import AuditBase
from caregauge.audit.cohort import is_within_limits
from caregauge.audit.verdicts import compute_cohort_verdicts
from caregauge.compliance.scorecards import REPORTED_VISIT_COLUMNS, visit_compliance
from caregauge.policy import CohortFilter
from caregauge.sources.storage import materialize, write_table


def _compare_filtered_visits(
    base: AuditBase, filters: Mapping[str, CohortFilter]
) -> DataFrame:
    """Return before and after flags per visit and ``filter_name``; after flags are null if the visit is filtered out."""
    # Periods are audited independently, so labeling each cohort as a period evaluates them all in one pass.
    cohort_labels = F.array(
        F.lit(""),
        *(
            F.when(is_within_limits(cohort_filter), name)
            for name, cohort_filter in filters.items()
        ),
    )
    verdicts = compute_cohort_verdicts(
        replace(
            base,
            cohort=base.cohort.withColumn(
                "period", F.explode(F.array_compact(cohort_labels))
            ),
        )
    )
    flags_by_cohort = F.expr(
        "map_from_entries(collect_list((period, (screened, completed)))) AS flags"
    )
    visits = (
        visit_compliance(verdicts, "period")
        .groupBy(*REPORTED_VISIT_COLUMNS)
        .agg(flags_by_cohort)
    )
    return visits.withColumn("filter_name", F.explode(F.lit(list(filters)))).selectExpr(
        "filter_name",
        *REPORTED_VISIT_COLUMNS,
        *(f"flags[''].{flag} AS {flag}_before" for flag in ("screened", "completed")),
        *(
            f"flags[filter_name].{flag} AS {flag}_after"
            for flag in ("screened", "completed")
        ),
    )


def compute_filter_impact(
    base: AuditBase, filters: Mapping[str, CohortFilter], folder: str
) -> DataFrame:
    """Rerun the audit on one period's materialized base with each named filter, and summarize the impact per clinic.

    A retained visit's verdict can change, because first screens, lookback counts and shared visit numbers
    depend on the cohort. Overwrites the table in ``folder`` with the dropped and changed visits.
    """
    visits = materialize(_compare_filtered_visits(base, filters), "filtered")
    write_table(
        visits.filter(
            "NOT (screened_before <=> screened_after AND completed_before <=> completed_after)"
        ),
        folder,
    )
    return visits.groupBy("filter_name", "current_location").agg(
        F.expr("count(*) AS visit_count"),
        F.expr("count_if(screened_before = 1) AS screened_visits"),
        F.expr("count(screened_after) AS kept_visits"),
        F.expr("count_if(screened_after = 1) AS kept_screened"),
        F.expr("count_if(completed_after = 1) AS kept_completed"),
        F.expr("count_if(screened_after <> screened_before) AS screened_changed"),
        F.expr("count_if(completed_after <> completed_before) AS completed_changed"),
    )
