"""A screening star schema for dashboards, with visit and problem fact tables and six dimensions.

Surrogate keys are hashes of the natural keys. They are therefore stable across loads, and facts can derive them
without a join that would be skewed by a single clinic, date or provider. Each table is a ``VersionedTable``, and a
load commits the same version number to all of them. Visit facts are committed last, which publishes the version.
"""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregauge.audit.answers import prefilter_site_by_visits
from caregauge.audit.cohort import get_service_specialties
from caregauge.functions.problem_sets import bitmask_positions, problem_field
from caregauge.history.coverage import with_admit_date
from caregauge.history.summary import (
    VISIT_IDS,
    get_patient_visits,
    build_summary_with_problems,
)
from caregauge.identity.record_history import (
    VERSION_SCHEMA,
    RecordHistory,
    filter_by_patients,
    build_record_versions,
)
from caregauge.operators.bloom import bloom_prefilter
from caregauge.operators.joins import deduplicate_with_counts, salted_join
from caregauge.operators.sequences import with_history
from caregauge.period import Period
from caregauge.questionnaire import CHECKLISTS, NUMERIC_ITEMS, PROBLEMS
from caregauge.session import run_concurrently
from caregauge.sources.storage import materialize
from caregauge.sources.tables import Site
from caregauge.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Loads smaller than this fraction of all visits prefilter the source tables.
SMALL_LOAD_FRACTION = 0.2


class Dimension(NamedTuple):
    """A dimension's surrogate ``key`` name, natural key columns (``identity``) and ``schema`` without ``key``."""

    key: str
    identity: tuple[str, ...]
    schema: str

    def generated_key(self) -> Column:
        # The "=" prefix distinguishes NULL from an empty string.
        parts = (
            F.concat(F.lit("="), F.col(name).cast("string")) for name in self.identity
        )
        return F.md5(F.concat_ws("", *parts)).alias(self.key)


DIMENSIONS = {
    "dates": Dimension(
        "date_key",
        ("admit_date",),
        "admit_date date, week date, month date, weekday string",
    ),
    "locations": Dimension(
        "location_key", ("location_id",), "location_id bigint, clinic string"
    ),
    "providers": Dimension("provider_key", ("provider_name",), "provider_name string"),
    "services": Dimension(
        "service_key", ("service_id",), "service_id bigint, specialty string"
    ),
    "problems": Dimension("problem_key", ("label",), "label string, category string"),
    "patient_versions": Dimension(
        "patient_key", ("patient_id", "version"), VERSION_SCHEMA
    ),
}
# Tables bucketed by patient, and dimensions that don't grow with the number of visits.
_PATIENT_TABLES = ("patient_versions", "visit_facts", "problem_facts")
_SMALL_DIMENSIONS = ("dates", "locations", "services", "problems")
# Dimensions shared by both fact tables.
_SHARED_DIMENSIONS = ("dates", "locations", "providers", "services")
_SHARED_KEYS = [DIMENSIONS[name].key for name in _SHARED_DIMENSIONS]
_VISIT_SCHEMA = f"visit_id bigint, patient_id bigint, {', '.join(f'{key} string' for key in _SHARED_KEYS)}"
_CARE_SETTING_COLUMNS = ("location_id", "provider_name", "service_id")
_MEASURES = ("admit_ts", "score", "attested", "declined")
_Expansion = Callable[[DataFrame], DataFrame]


class IntegrityError(ValueError):
    """Raised when a fact's foreign key doesn't match exactly one dimension row."""


def _filter_site_to_visits(site: Site, visits: DataFrame) -> Site:
    """Restrict the site to ``visits``. Small loads (e.g. daily) prefilter to avoid shuffling other visits' answers."""
    filtered_site = site.with_tables(visits=visits)
    is_small = visits.count() < SMALL_LOAD_FRACTION * site["visits"].count()
    return (
        prefilter_site_by_visits(filtered_site, visits, (*NUMERIC_ITEMS, *CHECKLISTS))
        if is_small
        else filtered_site
    )


def _admitted_between(first_day: date | None, last_day: date | None) -> Column:
    admit_date = F.to_date("admit_ts")
    return admit_date.between(first_day or admit_date, last_day or admit_date)


def mart_summary(site: Site) -> DataFrame:
    """Build the input to the fact tables: each visit's summary, problem bitmask and service."""
    services = deduplicate_with_counts(
        get_patient_visits(site).select(*VISIT_IDS, "service_id"), *VISIT_IDS
    )
    summary = build_summary_with_problems(site).join(services, VISIT_IDS)
    return summary.select(*VISIT_IDS, *_CARE_SETTING_COLUMNS, *_MEASURES, "problems")


def _with_shared_keys(visits: DataFrame) -> DataFrame:
    """Add the shared dimensions' surrogate keys. They are much wider than the natural keys, so they are added late."""
    return with_admit_date(visits).select(
        "*", *(DIMENSIONS[name].generated_key() for name in _SHARED_DIMENSIONS)
    )


def _members(site: Site, visits: DataFrame) -> dict[str, DataFrame]:
    """Build the non-patient dimension rows for ``visits``, including values missing from the lookup tables."""
    clinics = (
        site["location_labels"]
        .groupBy("location_id")
        .agg(F.min("display_name").alias("clinic"))
    )
    specialties = (
        get_service_specialties(site)
        .groupBy("service_id")
        .agg(F.min("specialty").alias("specialty"))
    )
    date_exprs = (
        f"trunc(admit_date, '{unit}') AS {unit}" for unit in ("week", "month")
    )
    problem_columns = (
        problem_field(field, F.col("id").cast("int")).alias(field)
        for field in ("label", "category")
    )
    return {
        "dates": visits.select("admit_date")
        .distinct()
        .selectExpr("*", *date_exprs, "dayname(admit_date) AS weekday"),
        "locations": visits.select("location_id")
        .distinct()
        .join(clinics, "location_id", "left"),
        "providers": visits.select("provider_name").distinct(),
        "services": visits.select("service_id")
        .distinct()
        .join(specialties, "service_id", "left"),
        "problems": site.spark.range(len(PROBLEMS), numPartitions=1).select(
            *problem_columns
        ),
    }


def _with_versions(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """As-of join each fact to its patient's latest ``version`` that started at or before the visit."""
    version_starts = versions.selectExpr(
        "patient_id", "valid_from AS admit_ts", "false AS is_fact", "version"
    )
    events = facts.withColumn("is_fact", F.lit(True)).unionByName(
        version_starts, allowMissingColumns=True
    )
    events = with_history(
        events,
        "patient_id",
        ["admit_ts", "is_fact", "version", "visit_id"],
        last=["version"],
    )
    return events.filter("is_fact").select(
        *facts.columns, F.col("last_version").alias("version")
    )


def _with_patient_key(facts: DataFrame) -> DataFrame:
    key = F.when(F.isnotnull("version"), DIMENSIONS["patient_versions"].generated_key())
    return facts.withColumn("patient_key", key).drop("version")


def _visit_facts(visits: DataFrame) -> DataFrame:
    """Replace the visits' dimension columns and patient ``version`` with surrogate keys."""
    return _with_patient_key(_with_shared_keys(visits)).drop(
        "admit_date", *_CARE_SETTING_COLUMNS
    )


def _problem_facts(visits: DataFrame) -> DataFrame:
    """Explode ``problems`` into one row per visit and problem, replacing dimension columns with surrogate keys."""
    exploded = _with_shared_keys(visits).withColumn(
        "position", F.explode(bitmask_positions("problems"))
    )
    labelled = exploded.withColumn("label", problem_field("label", "position"))
    keyed = labelled.select("*", DIMENSIONS["problems"].generated_key())
    return keyed.drop(
        "admit_ts",
        "admit_date",
        *_CARE_SETTING_COLUMNS,
        "problems",
        "position",
        "label",
    )


def check_keys(facts: list[DataFrame], dimensions: dict[str, DataFrame]) -> None:
    """Raise ``IntegrityError`` unless every foreign key in the facts matches exactly one dimension row."""

    def unpivot_keys(df: DataFrame, is_member: bool) -> DataFrame:
        key_columns = [
            dimension.key
            for dimension in DIMENSIONS.values()
            if dimension.key in df.columns
        ]
        return df.unpivot([], key_columns, "name", "key").withColumn(
            "is_member", F.lit(is_member)
        )

    key_dfs = [unpivot_keys(df, False) for df in facts] + [
        unpivot_keys(df, True) for df in dimensions.values()
    ]
    match_counts = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("name", "key")
        .agg(F.count_if("is_member").alias("members"))
    )
    if (
        violations := match_counts.filter("members <> 1 OR key IS NULL")
        .groupBy("name")
        .count()
        .collect()
    ):
        details = ", ".join(f"{count} of {name}" for name, count in sorted(violations))
        raise IntegrityError(
            f"the load is not published, as keys don't find exactly one member: {details}"
        )


class ScreeningMart:
    """The star schema's tables, each in a subfolder of ``folder``. Loads must not run concurrently."""

    def __init__(self, spark: SparkSession, folder: str):
        def make_table(name: str, schema: str, keys: list[str]) -> VersionedTable:
            bucket_by = ["patient_id"] if name in _PATIENT_TABLES else keys
            num_buckets = 1 if name in _SMALL_DIMENSIONS else None
            return VersionedTable(
                spark,
                f"{folder}/{name}",
                schema,
                keys,
                bucket_by,
                num_buckets,
                sift=name in _PATIENT_TABLES,
            )

        measures_schema = (
            "admit_ts timestamp_ntz, score int, attested int, declined int"
        )
        self.spark = spark
        self.folder = folder
        self._history = RecordHistory(spark, f"{folder}/history")
        self._tables = {
            **{
                name: make_table(name, f"{key} string, {schema}", [key])
                for name, (key, _, schema) in DIMENSIONS.items()
            },
            "problem_facts": make_table(
                "problem_facts",
                f"{_VISIT_SCHEMA}, problem_key string",
                ["visit_id", "problem_key"],
            ),
            "visit_facts": make_table(
                "visit_facts",
                f"{_VISIT_SCHEMA}, patient_key string, {measures_schema}",
                ["visit_id"],
            ),
        }

    def loads(self) -> int:
        """Return the number of published loads."""
        return self._tables["visit_facts"].next_version()

    def tables(self) -> dict[str, DataFrame]:
        """Return the fact and dimension tables by name, all as of the last published load."""
        load_count = self.loads()
        return {
            name: table.read(before=load_count) for name, table in self._tables.items()
        }

    def _store_facts(
        self,
        name: str,
        existing: DataFrame,
        new: DataFrame,
        visits: DataFrame,
        build_facts: _Expansion,
        number: int,
    ) -> None:
        """Replace the ``existing`` facts with ``new``. If there are none to diff, only ``visits`` is shuffled."""
        if existing.isEmpty():
            self._tables[name].commit(visits, number, finish=build_facts)
        else:
            self._tables[name].exchange(existing, new, number)

    def load(
        self,
        site: Site,
        first_day: date | None = None,
        last_day: date | None = None,
        summary: DataFrame | None = None,
    ) -> None:
        """Upsert the visits admitted in a date range (all dates by default), along with their answers.

        Loads may run in any order. If a backfilled visit changes which patient record version applies to a stored
        visit, that fact's patient key is updated. Only the buckets of the loaded patients are read.

        Several loads from one site can share its materialized ``mart_summary``, so that its answers are joined once.
        """
        load_version = self.loads()
        log.info("loading %s as version %d", self.folder, load_version)
        if first_day and last_day:
            site = site.within(Period(first_day, last_day))
        admitted = site["visits"].filter(_admitted_between(first_day, last_day))
        if summary is None:
            summary = materialize(
                mart_summary(_filter_site_to_visits(site, admitted)), "visits"
            )
        visits = summary.filter(_admitted_between(first_day, last_day))
        patients, _ = run_concurrently(
            self.spark,
            [
                partial(
                    materialize,
                    admitted.select("patient_id").dropna().distinct(),
                    "patients",
                ),
                partial(self._history.take_in, admitted, load_version),
            ],
        )
        versions = build_record_versions(
            filter_by_patients(self._history.visits, patients)
        )
        versions = materialize(versions, "versions").select(
            DIMENSIONS["patient_versions"].generated_key(), "*"
        )
        existing = {
            name: filter_by_patients(self._tables[name], patients, load_version)
            for name in ("patient_versions", "visit_facts")
        }

        # A visit can't change a patient's record history before its admit date, so earlier facts are unaffected.
        affected_facts = materialize(
            existing["visit_facts"].filter(_admitted_between(first_day, None)), "stored"
        )
        versioned_visits = materialize(
            _with_versions(visits.drop("problems"), versions), "facts"
        )
        visit_facts = _visit_facts(versioned_visits)
        if not affected_facts.isEmpty():
            facts_to_rekey = affected_facts.join(visits, "visit_id", "left_anti").drop(
                "patient_key"
            )
            visit_facts = visit_facts.unionByName(
                _with_patient_key(_with_versions(facts_to_rekey, versions))
            )
        problem_visits = visits.filter("problems <> 0").select(
            *VISIT_IDS, *_CARE_SETTING_COLUMNS, "admit_ts", "problems"
        )
        problem_facts = _problem_facts(problem_visits)
        candidates = bloom_prefilter(
            self._tables["problem_facts"].read(before=load_version, near=patients),
            visits,
            "visit_id",
        )
        existing_problems = candidates.join(visits, "visit_id", "left_semi").join(
            patients, "patient_id", "left_semi"
        )
        existing_problems = materialize(existing_problems, "reloaded")
        commits = [
            partial(
                self._tables[name].commit,
                members.select(DIMENSIONS[name].generated_key(), "*"),
                load_version,
            )
            for name, members in _members(site, with_admit_date(visits)).items()
        ]
        commits.append(
            partial(
                self._tables["patient_versions"].exchange,
                existing["patient_versions"],
                versions,
                load_version,
            )
        )
        commits.append(
            partial(
                self._store_facts,
                "problem_facts",
                existing_problems,
                problem_facts,
                problem_visits,
                _problem_facts,
                load_version,
            )
        )
        run_concurrently(self.spark, commits)

        dimensions = {
            name: self._tables[name].read()
            for name in (*_SHARED_DIMENSIONS, "problems")
        }
        dimensions["patient_versions"] = filter_by_patients(
            self._tables["patient_versions"], patients
        )
        check_keys([visit_facts, problem_facts], dimensions)
        self._store_facts(
            "visit_facts",
            affected_facts,
            visit_facts,
            versioned_visits,
            _visit_facts,
            load_version,
        )

    def visits(self) -> DataFrame:
        """Return the visit facts joined to their dimensions, with the patient's point-in-time and current MRN."""
        tables = self.tables()
        facts = tables["visit_facts"]
        versions = tables["patient_versions"]
        joined = facts
        for name in _SHARED_DIMENSIONS:
            joined = joined.join(tables[name], DIMENSIONS[name].key)
        patient_lookups = {
            "patient_key": versions.selectExpr(
                "patient_key", "version AS patient_version", "mrn"
            ),
            "patient_id": versions.filter("valid_to IS NULL").selectExpr(
                "patient_id", "mrn AS current_mrn"
            ),
        }
        for join_key, lookup in patient_lookups.items():
            joined = salted_join(
                joined,
                lookup,
                [join_key],
                "inner",
                spread_by=["visit_id"],
                sized_like=facts,
            )
        joined = joined.join(
            tables["problem_facts"].groupBy("visit_id").count(), "visit_id", "left"
        )
        return joined.selectExpr(
            *(
                "visit_id",
                "admit_date",
                "location_id",
                "clinic",
                "provider_name",
                "specialty",
            ),
            *(
                "patient_id",
                "patient_version",
                "mrn",
                "current_mrn",
                "score",
                "attested",
                "declined",
            ),
            "int(coalesce(count, 0)) AS problem_count",
        )
