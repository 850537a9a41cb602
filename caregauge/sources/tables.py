"""Schema-validated access to a site's input tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregauge.functions.text import text_equals
from caregauge.operators.joins import join_copartitioned
from caregauge.period import Period
from caregauge.policy import Policy
from caregauge.session import run_concurrently
from caregauge.sources import files
from caregauge.sources.admission_ranges import prune_ranges
from caregauge.sources.provenance import files_fingerprint, fingerprint
from caregauge.sources.schemas import PARENTS, TABLES
from caregauge.sources.spellings import build_spelling_filter

# Lookup tables up to this size on disk are broadcast.
BROADCAST_BYTES = 4 * 1024 * 1024
POLICY_FILE = "policy.json"
POLICY_TABLE = "audit_policy"
# Tables where ``load_into_catalog`` stores the rows of non-skewed visits, all remaining rows, and any skewed visit ids.
BY_VISIT_TABLES = {name: f"{name}_by_visit" for name in PARENTS}
UNBUCKETED_TABLES = {
    name: f"{name}_loose" for name in PARENTS if name != "text_observations"
}
SKEWED_VISITS_TABLE = "crowded_visits"


class SourceError(ValueError):
    """An input table is missing or doesn't match its declared schema."""


def table_path(folder: str, name: str) -> str:
    """Return a table's path in a data folder. It may be a single Parquet file or a folder of them."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform_to_schema(
    rows: DataFrame, name: str, carried: Sequence[str] = ()
) -> DataFrame:
    """Select the declared columns of table ``name`` plus ``carried``. Raise ``SourceError`` on a schema mismatch."""
    dtypes = {column.lower(): dtype for column, dtype in rows.dtypes}
    errors = [
        (
            f"column {column} is {dtypes[column]}, not {expected}"
            if column in dtypes
            else f"column {column} is missing"
        )
        for column, expected in TABLES[name].items()
        if dtypes.get(column) != expected
    ]
    if errors:
        raise SourceError(f"table {name}: {'; '.join(errors)}")
    columns = list(dict.fromkeys([*TABLES[name], *carried]))
    return rows if rows.columns == columns else rows.select(*columns)


def _read_policy(spark: SparkSession, folder: str) -> Policy:
    path = f"{folder.rstrip('/')}/{POLICY_FILE}"
    if not files.exists(spark, path):
        return Policy()
    return Policy.from_json(spark.read.text(path, wholetext=True).first().value)


@dataclass(eq=False)
class Site:
    """One site's tables and policy. ``site["visits"]`` loads and validates a table on first use.

    ``carried`` names the bucketing column shared by all descendant tables of visits, if there is one.
    """

    spark: SparkSession
    load: Callable[[str], DataFrame]
    policy: Policy = Policy()
    carried: tuple[str, ...] = ()
    _parts: tuple["Site", ...] = ()
    _exchanged: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        self._opened: dict[str, DataFrame] = {}
        self._tables: dict[str, DataFrame] = {}
        self._lookups: dict[str, DataFrame] = {}
        self._fingerprints: dict[str, str] = {}
        self._matches: dict[tuple[str, str, str], DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, policy: Policy | None = None
    ) -> "Site":
        """Create a site from ``<folder>/<table>.parquet``. The policy defaults to the folder's ``policy.json``, if any.

        Pass ``catalog:<database>`` as the folder to read from that database instead.
        """
        if folder.startswith("catalog:"):
            return cls.from_catalog(spark, folder.removeprefix("catalog:"), policy)
        policy = policy or _read_policy(spark, folder)
        return cls(
            spark, lambda name: spark.read.parquet(table_path(folder, name)), policy
        )

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, database: str, policy: Policy | None = None
    ) -> "Site":
        """Create a site from ``<database>.<table>``. The policy defaults to the one loaded with the tables, if any."""

        def table_exists(table: str) -> bool:
            return spark.catalog.tableExists(f"{database}.{table}")

        def build_site(table_names: Mapping[str, str], **layout) -> Site:
            return cls(
                spark,
                lambda name: spark.table(f"{database}.{table_names.get(name, name)}"),
                policy,
                **layout,
            )

        if policy is None and table_exists(POLICY_TABLE):
            policy = Policy.from_json(
                spark.table(f"{database}.{POLICY_TABLE}").first()[0]
            )
        policy, parts = policy or Policy(), []
        if table_exists(BY_VISIT_TABLES["list_values"]):
            parts.append(build_site(BY_VISIT_TABLES, carried=("visit_id",)))
            if table_exists(SKEWED_VISITS_TABLE):
                parts.append(build_site(UNBUCKETED_TABLES))
        return build_site({}, _parts=tuple(parts))

    def _stored(self, name: str) -> DataFrame:
        """Return a table as stored, including any columns added by its storage layout."""
        if name not in self._opened:
            try:
                self._opened[name] = self.load(name)
            except AnalysisException as error:
                raise SourceError(
                    f"table {name} cannot be read: {error.getMessage()}"
                ) from error
        return self._opened[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = conform_to_schema(
                self._stored(name), name, self.carried if name in PARENTS else ()
            )
        return self._tables[name]

    def open(self, *names: str) -> None:
        """List files and validate schemas for several tables concurrently, instead of one by one on first use."""
        run_concurrently(
            self.spark,
            [
                partial(self.__getitem__, name)
                for name in names
                if name not in self._tables
            ],
        )

    def lookup(self, name: str) -> DataFrame:
        """Return a lookup table, with a broadcast hint if it is small on disk. Otherwise Spark picks the join strategy."""
        if name not in self._lookups:
            df = self[name]
            size_bytes = sum(
                files.size(self.spark, unquote(path)) for path in df.inputFiles()
            )
            self._lookups[name] = (
                F.broadcast(df) if 0 < size_bytes <= BROADCAST_BYTES else df
            )
        return self._lookups[name]

    def matching(self, name: str, column: str, literal: str) -> DataFrame:
        """Return rows where ``column`` equals ``literal``, ignoring case and trailing spaces, using pushdown if possible."""
        if (key := (name, column, literal)) not in self._matches:
            df = self[name]
            predicate = (
                text_equals(column, literal)
                if name in self._exchanged
                else build_spelling_filter(df, column, literal)
            )
            self._matches[key] = df.filter(predicate)
        return self._matches[key]

    def fingerprint(self, name: str) -> str:
        """Return a digest that changes with a table's files. For a computed table, it is valid only in this application."""
        if name not in self._fingerprints:
            files_digest = files_fingerprint(self[name])
            is_computed = name in self._exchanged or not files_digest
            self._fingerprints[name] = (
                fingerprint([files_digest, self[name].semanticHash()])
                if is_computed
                else files_digest
            )
        return self._fingerprints[name]

    def parts(self) -> tuple["Site", ...]:
        """Return sub-sites that together hold all descendant rows of visits. No visit is split across sub-sites."""
        return self._parts or (self,)

    def join(
        self, rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join rows that belong to the same visit. If they retain the ``carried`` column, bucketing avoids a shuffle."""
        if all(part.carried for part in self.parts()):
            return join_copartitioned(rows, other, "visit_id", keys, how)
        return rows.join(other, list(keys), how)

    def within(
        self, *periods: Period, days_before: int = 0, days_after: int = 0
    ) -> "Site":
        """Return a pruned site with at least the visits in the padded periods and all their descendant rows.

        For tables clustered by admission, most other data is skipped.
        """
        return replace(
            self,
            load=lambda name: prune_ranges(
                self._stored(name), periods, days_before, days_after
            ),
            _parts=tuple(
                part.within(*periods, days_before=days_before, days_after=days_after)
                for part in self._parts
            ),
        )

    def with_tables(self, **tables: DataFrame) -> "Site":
        """Return a copy of the site with some tables overridden, for example to audit an earlier state."""
        return replace(
            self,
            load=lambda name: tables[name] if name in tables else self._stored(name),
            _parts=(),
            _exchanged=self._exchanged.union(tables),
        )
