"""Refresh a data mart's reporting tables from a single pass over the sources.

Extracting the answers dominates the cost of any scorecard or history. A scheduled run does it
once, writes that base table, and derives the other tables from it concurrently. The tables are
published atomically as the folder's ``current_snapshot``.
"""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from caregauge.audit.base import AuditBase
from caregauge.audit.verdicts import compute_cohort_verdicts
from caregauge.compliance import scorecards
from caregauge.history import coverage, monitoring, progress
from caregauge.history.summary import visit_summary
from caregauge.period import Period
from caregauge.session import run_concurrently
from caregauge.sources.editions import next_edition
from caregauge.sources.storage import write_table
from caregauge.sources.tables import Site


def _refresh(
    folder: str,
    base_name: str,
    base: DataFrame,
    transforms: Mapping[str, Callable[[DataFrame], DataFrame]],
) -> dict[str, DataFrame]:
    with next_edition(base.sparkSession, folder) as snapshot:
        base_table = write_table(base, f"{snapshot}/{base_name}")

        def write_derived_table(name: str) -> DataFrame:
            return write_table(transforms[name](base_table), f"{snapshot}/{name}")

        tables = run_concurrently(
            base.sparkSession,
            [partial(write_derived_table, name) for name in transforms],
        )
    return {base_name: base_table, **dict(zip(transforms, tables))}


def refresh_scorecards(site: Site, period: Period, folder: str) -> dict[str, DataFrame]:
    """Publish the period's scorecards to ``<folder>/<start>_<end>`` and return them by name."""
    visits = scorecards.visit_compliance(
        compute_cohort_verdicts(AuditBase.of(site, period).materialized())
    )
    transforms = {
        "clinic_monthly_compliance": scorecards.clinic_monthly_compliance,
        "provider_compliance_ranking": scorecards.provider_compliance_ranking,
        "service_compliance_rollup": scorecards.service_compliance_rollup,
        "daily_screening_calendar": partial(
            scorecards.daily_screening_calendar, period=period
        ),
        "completion_rule_comparison": scorecards.completion_rule_comparison,
    }
    return _refresh(f"{folder}/{period}", "visit_compliance", visits, transforms)


def refresh_histories(site: Site, as_of: date, folder: str) -> dict[str, DataFrame]:
    """Publish all longitudinal patient and clinic tables and return them by name."""
    days = site.policy.lookback_days
    transforms = {
        "visit_lookback": partial(coverage.visit_lookback, lookback_days=days),
        "attestation_check": partial(coverage.attestation_check, lookback_days=days),
        "patients_due": partial(coverage.patients_due, as_of=as_of, lookback_days=days),
        "coverage_intervals": partial(coverage.coverage_intervals, lookback_days=days),
        "lookback_sensitivity": lambda summary: coverage.lookback_sensitivity(
            summary, coverage.COMPARED_LOOKBACKS
        ),
        "required_screen_schedule": partial(
            coverage.required_screen_schedule, lookback_days=days
        ),
        "unscored_streaks": lambda summary: progress.unscored_streaks(
            summary, progress.MIN_STREAK_LENGTH
        ),
        "time_to_first_score": progress.time_to_first_score,
        "band_transitions": progress.band_transitions,
        "last_score_as_of": progress.last_score_as_of,
        "score_trajectory": progress.score_trajectory,
        "high_score_followup": partial(progress.high_score_followup, within_days=days),
        "screening_control_chart": monitoring.screening_control_chart,
        "provider_case_mix": monitoring.provider_case_mix,
    }
    return _refresh(folder, "visit_summary", visit_summary(site), transforms)


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    row_counts = (
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, row_counts)
