"""Run the audit in stages, persisting each intermediate result as a separate table."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.audit import extracts, patients
from caregauge.audit.answers import get_required_answer_tables
from caregauge.audit.base import VISIT_KEY, AuditBase
from caregauge.audit.cohort import COHORT_TABLES, visit_cohort
from caregauge.audit.layout import (
    COMPACT_COLUMNS,
    EMPTY_PROBLEM_VALUES,
    to_compact_report,
)
from caregauge.audit.report import assemble_report
from caregauge.audit.screening import (
    VISIT_NUMBER_KEY,
    assemble_screening,
    find_skewed_visit_numbers,
)
from caregauge.functions.problem_sets import indicators_to_bitmask_sql
from caregauge.operators.products import LargeProducts
from caregauge.period import Period
from caregauge.questionnaire import (
    ATTESTED,
    CHECKLISTS,
    COMMENT,
    DECLINED,
    ITEMS_BY_NAME,
    SCORE,
)
from caregauge.session import run_concurrently
from caregauge.sources.provenance import (
    StageManifest,
    fingerprint,
    read_manifest,
    write_stage,
)
from caregauge.sources.storage import materialize
from caregauge.sources.tables import Site, SourceError

log = logging.getLogger(__name__)

# The questionnaire item required by each stage that reads answers from the source tables.
_ITEM_BY_STAGE = {
    "stress_scores": SCORE,
    "lookback_screen_count": SCORE,
    **{f"{item}_problems": item for item in CHECKLISTS},
    "attested_screen": ATTESTED,
    "screening_comments": COMMENT,
    "screening_declined": DECLINED,
}
# Maps each stage to its upstream dependencies.
STAGES: dict[str, tuple[str, ...]] = {
    "visit_cohort": (),
    **dict.fromkeys(_ITEM_BY_STAGE, ("visit_cohort",)),
    "period_screen_count": ("stress_scores",),
    "first_screen": ("visit_cohort", "stress_scores"),
    "visit_screening": (
        "visit_cohort",
        *_ITEM_BY_STAGE,
        "period_screen_count",
        "first_screen",
    ),
    "audit_report": ("visit_cohort", "visit_screening"),
}
# The source tables each stage reads in addition to those of its upstream stages.
_SOURCES_BY_STAGE = {
    "visit_cohort": COHORT_TABLES,
    **{
        stage: get_required_answer_tables([item])
        for stage, item in _ITEM_BY_STAGE.items()
    },
}
# The stages that depend on each policy setting. Changing an unlisted one invalidates the cohort, and so every stage.
_STAGES_BY_SETTING = {
    "clinic_record": [
        stage for stage, item in _ITEM_BY_STAGE.items() if item in ITEMS_BY_NAME
    ],
    "lookback_days": ["lookback_screen_count"],
    "multispecialty_clinic": ["audit_report"],
}


class StagedAudit:
    """The stages of one period's audit, stored in ``<folder>/<start>_<end>/<stage>``.

    Each stage has a manifest of its source files, settings and upstream stages, and is up to date until one of
    those changes. A source that is no longer readable, such as an archived extract, does not invalidate the stage.
    """

    def __init__(self, site: Site, period: Period, folder: str):
        self.site = site
        self.period = period
        self.folder = f"{folder}/{period}"
        self._opened: dict[str, DataFrame] = {}
        self._sources: dict[str, str | None] = {}

    def table(self, stage: str) -> DataFrame:
        if stage not in self._opened:
            self._opened[stage] = self.site.spark.read.parquet(f"{self.folder}/{stage}")
        return self._opened[stage]

    def create_views(self) -> None:
        """Register each finished stage as a temporary view of the same name, for inspection with SQL."""
        for stage in STAGES.keys() - self.unfinished():
            self.table(stage).createOrReplaceTempView(stage)

    def _stamps(self, stages: Iterable[str]) -> dict[str, StageManifest | None]:
        return {
            stage: read_manifest(self.site.spark, f"{self.folder}/{stage}")
            for stage in stages
        }

    def _source(self, name: str) -> str | None:
        if name not in self._sources:
            try:
                self._sources[name] = self.site.fingerprint(name)
            except SourceError:
                log.warning(
                    "table %s can't be read, and the stages made from it are taken as they are",
                    name,
                )
                self._sources[name] = None
        return self._sources[name]

    def _inputs(
        self, stage: str, manifests: Mapping[str, StageManifest]
    ) -> dict[str, str | None]:
        """Return the current fingerprints of a stage's source tables, settings and upstream stages."""
        fingerprints = {
            f"table {name}": self._source(name)
            for name in _SOURCES_BY_STAGE.get(stage, ())
        }
        for name, value in vars(self.site.policy).items():
            if stage in _STAGES_BY_SETTING.get(name, ["visit_cohort"]):
                fingerprints[f"setting {name}"] = fingerprint(value)
        return fingerprints | {
            f"stage {name}": manifests[name].id for name in STAGES[stage]
        }

    def reasons_to_run(self) -> dict[str, str]:
        """Map each missing, partially written or stale stage to the reason it needs to run."""
        manifests, reasons = self._stamps(STAGES), {}
        for stage, manifest in manifests.items():
            if not manifest:
                reasons[stage] = "not stored"
            elif pending_upstream := [
                name for name in STAGES[stage] if name in reasons
            ]:
                reasons[stage] = f"follows {', '.join(pending_upstream)}"
            elif changed_inputs := manifest.changed(self._inputs(stage, manifests)):
                reasons[stage] = f"{', '.join(changed_inputs)} changed"
        return reasons

    def unfinished(self) -> list[str]:
        return list(self.reasons_to_run())

    def run(self, *, rerun: bool = False) -> None:
        """Run the unfinished stages, or all stages if ``rerun`` is set. Independent stages run concurrently."""
        reasons = dict.fromkeys(STAGES, "asked for") if rerun else self.reasons_to_run()
        for stage, reason in reasons.items():
            log.info("%s will run: %s", stage, reason)
        pending = list(reasons)
        while pending:
            ready = [
                stage
                for stage in pending
                if not set(STAGES[stage]).intersection(pending)
            ]
            self._store(ready)
            pending = [stage for stage in pending if stage not in ready]

    def run_stage(self, stage: str) -> None:
        """Recompute one stage from its stored upstream stages, invalidating its downstream stages."""
        if stage not in STAGES:
            raise ValueError(
                f"unknown stage {stage!r}; choose from {', '.join(STAGES)}"
            )
        if missing := [name for name in self.unfinished() if name in STAGES[stage]]:
            raise FileNotFoundError(
                f"{stage} needs these stages in {self.folder} first: {', '.join(missing)}"
            )
        self._store([stage])

    def sizes(self) -> DataFrame:
        """Return the row count and distinct patient count of each finished stage."""
        unfinished = self.unfinished()
        finished = [stage for stage in STAGES if stage not in unfinished]
        stage_dfs = [
            self.table(stage).selectExpr(f"'{stage}' AS stage", "mrn", "1 AS counted")
            for stage in finished
        ]
        placeholder_rows = self.site.spark.range(1).select(
            F.explode(F.lit(finished)), F.lit(None), F.lit(0)
        )
        return (
            reduce(DataFrame.union, [*stage_dfs, placeholder_rows])
            .groupBy("stage")
            .agg(
                F.expr("sum(counted) AS row_count"),
                F.expr("count(DISTINCT mrn) AS patients"),
            )
        )

    def _store(self, stages: Sequence[str]) -> None:
        log.info("storing %s", ", ".join(stages))
        manifests = self._stamps({name for stage in stages for name in STAGES[stage]})
        fingerprints, base = {
            stage: self._inputs(stage, manifests) for stage in stages
        }, None
        if items := sorted(
            {_ITEM_BY_STAGE[stage] for stage in stages if stage in _ITEM_BY_STAGE}
        ):
            answers = materialize(
                AuditBase.of(self.site, self.period, items=items).answers, "answers"
            )
            base = AuditBase(self._input("visit_cohort"), answers, self.site.policy)
            if len(items) > 1:
                base = base.joined()

        def compute_and_write(stage: str) -> None:
            df = self._compute(stage, base).drop("period")
            self._opened[stage] = write_stage(
                df, f"{self.folder}/{stage}", fingerprints[stage]
            )

        run_concurrently(
            self.site.spark, [partial(compute_and_write, stage) for stage in stages]
        )

    def _input(self, stage: str) -> DataFrame:
        return self.table(stage).withColumn(
            "period", F.lit(self.period.start).cast("date")
        )

    def _compute(self, stage: str, base: AuditBase | None) -> DataFrame:
        match stage:
            case "visit_cohort":
                return visit_cohort(self.site, self.period)
            case "stress_scores":
                return extracts.stress_scores(base.cohort_answers())
            case "lookback_screen_count":
                return patients.lookback_screen_count(base)
            case "attested_screen":
                return extracts.attested_screen(base.cohort_answers())
            case "screening_comments":
                return extracts.screening_comments(base.cohort_answers())
            case "screening_declined":
                return extracts.screening_declined(base.cohort_answers())
            case "period_screen_count":
                return patients.period_screen_count(self._input("stress_scores"))
            case "first_screen":
                return patients.first_screen(
                    self._input("visit_cohort"), self._input("stress_scores")
                )
            case "visit_screening":
                cohort = self._input("visit_cohort")
                answers = self._answers()
                return to_compact_report(
                    assemble_screening(
                        cohort,
                        answers,
                        self._history(),
                        find_skewed_visit_numbers(cohort, answers),
                    )
                )
            case "audit_report":
                cohort = self._input("visit_cohort")
                screening = self._input("visit_screening")
                join_keys = cohort.selectExpr(*VISIT_NUMBER_KEY, "1 AS factor").union(
                    screening.selectExpr(*VISIT_NUMBER_KEY, "2")
                )
                skewed_keys = LargeProducts.among(
                    join_keys.filter("visit_number IS NOT NULL"), VISIT_NUMBER_KEY
                )
                report = assemble_report(
                    cohort, screening, self.site.policy, skewed_keys
                )
                return report.select(*COMPACT_COLUMNS).fillna(
                    {"problem_values": EMPTY_PROBLEM_VALUES}
                )
            case _:
                return extracts.build_checklist_indicators(
                    base.cohort_answers(), _ITEM_BY_STAGE[stage]
                )

    def _answers(self) -> DataFrame:
        """Union the stored extracts into one long-format table of answers."""

        def to_long_format(
            stage: str, value: str = "string(NULL)", problems: str = "bigint(NULL)"
        ) -> DataFrame:
            columns = (
                f"'{_ITEM_BY_STAGE[stage]}' AS item",
                f"{value} AS value",
                f"{problems} AS problems",
            )
            return self._input(stage).selectExpr(*VISIT_KEY, *columns)

        answer_dfs = [
            to_long_format("stress_scores", "score"),
            to_long_format("attested_screen", "string(attested)"),
            to_long_format("screening_declined", "string(declined)"),
            to_long_format("screening_comments", "comment_text"),
            *(
                to_long_format(
                    f"{item}_problems", problems=indicators_to_bitmask_sql(item)
                )
                for item in CHECKLISTS
            ),
        ]
        return reduce(DataFrame.unionByName, answer_dfs)

    def _history(self) -> DataFrame:
        """Join the stored patient-level stages on the patient key."""
        history = self._input("lookback_screen_count")
        for stage in ("period_screen_count", "first_screen"):
            history = history.join(self._input(stage), patients.PATIENT_KEY, "left")
        return history
