"""The cohort and answers tables that all downstream audit steps are computed from."""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from caregauge.audit.answers import (
    get_required_answer_tables,
    aggregate_visit_answers,
    prefilter_site_by_visits,
)
from caregauge.audit.cohort import (
    COHORT_TABLES,
    get_lookback_visits,
    visit_cohort,
    prefilter_site_by_periods,
)
from caregauge.period import Period
from caregauge.policy import Policy
from caregauge.questionnaire import ITEMS
from caregauge.session import run_concurrently
from caregauge.sources.storage import materialize
from caregauge.sources.tables import Site

# The audit identifies visits by this natural key rather than by their ids.
VISIT_KEY = ("patient_name", "mrn", "visit_number", "clinic", "specialty", "period")
# Audits of up to this many days need only a small share of the stored answers, so they prefilter the entries.
SHORT_AUDIT_DAYS = 92


@dataclass(frozen=True)
class AuditBase:
    """The ``cohort`` for one or more periods, and the aggregated ``answers`` of all visits in its lookback range."""

    cohort: DataFrame
    answers: DataFrame
    policy: Policy
    _joined: DataFrame | None = None

    @classmethod
    def of(
        cls, site: Site, *periods: Period, items: Collection[str] = ITEMS
    ) -> "AuditBase":
        site.open(*COHORT_TABLES, *get_required_answer_tables(items))
        lookback_site = prefilter_site_by_periods(site, *periods)
        visits = get_lookback_visits(lookback_site, *periods)
        is_short_audit = sum(period.days for period in periods) <= SHORT_AUDIT_DAYS
        answers = aggregate_visit_answers(
            (
                prefilter_site_by_visits(lookback_site, visits, items)
                if is_short_audit
                else lookback_site
            ),
            visits,
            items,
        )
        return cls(visit_cohort(site, *periods), answers, site.policy)

    def materialized(self) -> "AuditBase":
        """Return a copy with both tables materialized, for steps that read them more than once."""
        cohort, answers = run_concurrently(
            self.cohort.sparkSession,
            [
                lambda: materialize(self.cohort, "cohort"),
                lambda: materialize(self.answers, "answers"),
            ],
        )
        return replace(self, cohort=cohort, answers=answers)

    def joined(self) -> "AuditBase":
        """Return a copy with ``cohort_answers`` materialized, so that downstream steps don't each shuffle both tables.

        The materialized rows identify a visit by the visit key alone; its ids, timestamp and ``copies`` are dropped.
        """
        answers = self.cohort_answers().drop(
            "visit_id", "patient_id", "admit_ts", "copies"
        )
        return replace(self, _joined=materialize(answers, "cohort-answers"))

    def cohort_answers(self) -> DataFrame:
        """Return the answers for visits in the cohort, with the visit key columns."""
        if self._joined is not None:
            return self._joined
        return self.cohort.select("visit_id", *VISIT_KEY).join(self.answers, "visit_id")
