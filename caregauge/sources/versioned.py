"""Versioned tables with upserts and key lookups on plain Parquet."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caregauge.operators.bloom import bloom_prefilter, bloom_anti_join
from caregauge.operators.joins import distinct_keys
from caregauge.sources import files
from caregauge.sources.storage import held, write_folders

TOMBSTONE_COLUMN = "_removed"
# A new table gets one bucket per shuffle partition, capped at MOST_BUCKETS, or USUAL_BUCKETS if the session sets none.
USUAL_BUCKETS, MOST_BUCKETS = 16, 1024
# A full file has about twice this many pages, and a page is the smallest unit that Parquet can skip.
SLOTS_PER_BUCKET = 64
# Limits the size of the predicate that a lookup pushes down to Parquet.
MAX_RANGES = 256
_MANIFEST_FILE = "_contents.json"
_Transform = Callable[[DataFrame], DataFrame]


class _Manifest(NamedTuple):
    """Metadata for one version. For each bucket, ``layers`` lists the layers containing its rows, oldest first."""

    version: int
    layers: list[list[str]]
    made_from: Mapping[str, str] | None


def covering_ranges(
    numbers: Iterable[int], most: int = MAX_RANGES
) -> list[tuple[int, int]]:
    """Return up to ``most`` inclusive ranges that cover all ``numbers`` and as few other values as possible."""
    ordered = sorted(numbers)
    gaps = [(lower, upper) for lower, upper in pairwise(ordered) if upper - lower > 1]
    widest_gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: most - 1])
    bounds = [
        *ordered[:1],
        *(bound for gap in widest_gaps for bound in gap),
        *ordered[-1:],
    ]
    return list(zip(bounds[::2], bounds[1::2]))


class VersionedTable:
    """A merge-on-read table of numbered change folders (layers), each replacing all rows for the keys it contains.

    Every layer is split into the same buckets by a hash of ``bucket_by``: the keys, or any SQL expressions that are
    constant per key. A lookup reads only the buckets it needs, so choose something that the rows of a batch share,
    such as their date. Each bucket's files are sorted by slot, a finer subdivision of the same hash, and a lookup
    skips the pages of slots it doesn't need. Even a lookup that touches every bucket may therefore read little data.

    A bucket with more than ``compact_after`` layers is compacted into one layer. Compaction is staggered: a commit
    rewrites at most 1/``compact_after`` of the buckets, rounded up. With ``sift``, readers use a Bloom filter to shuffle
    only the base rows that later layers may replace. This costs a small extra job and pays off for tables read in bulk.

    A commit becomes visible once its manifest is written, so readers always see a complete version. Recommitting the
    latest version overwrites it. Only one writer may run at a time. Keys must be non-null and should have few rows each.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        bucket_by: Sequence[str] | None = None,
        buckets: int | None = None,
        compact_after: int = 16,
        sift: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self.bucket_by = list(bucket_by or keys)
        self.compact_after = compact_after
        self.sift = sift
        partitions = int(
            spark.conf.get("spark.sql.shuffle.partitions", None) or USUAL_BUCKETS
        )
        self._buckets_if_new = buckets or min(partitions, MOST_BUCKETS)

    def _contents(self, before: int | None = None) -> _Manifest | None:
        for name in reversed(files.names(self.spark, self.folder)):
            version, _, layer_type = name.partition("-")
            if layer_type == "changes" and (before is None or int(version) < before):
                if metadata := files.read_metadata(
                    self.spark, f"{self.folder}/{name}", _MANIFEST_FILE
                ):
                    return _Manifest(**metadata)
        return None

    def _slot(self, buckets: int) -> Column:
        """Build the slot id column. Ids are unique across buckets, so one bucket's slots never match another's pages."""
        hash_expr = f"xxhash64({', '.join(self.bucket_by)})"
        offset_expr = f"pmod(shiftright({hash_expr}, 32), {SLOTS_PER_BUCKET})"
        return F.expr(
            f"int(pmod({hash_expr}, {buckets}) * {SLOTS_PER_BUCKET} + {offset_expr})"
        )

    def _paths(self, layers: Iterable[tuple[int, Sequence[str]]]) -> list[list[str]]:
        return [
            [f"{self.folder}/{name}/bucket={bucket}" for name in names]
            for bucket, names in layers
            if names
        ]

    def _merge(
        self,
        bucket_paths: list[list[str]],
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Merge the layers of the given buckets and return the live rows. Each bucket is a list of layer paths."""

        def load(paths: Sequence[str]) -> DataFrame:
            reader = self.spark.read.schema(
                f"{self.schema}, {TOMBSTONE_COLUMN} boolean, _version bigint, _slot int"
            )
            rows = reader.parquet(*paths)
            return (prefilter(rows) if prefilter else rows).drop("_slot")

        if not bucket_paths:
            return self.spark.sql(
                f"SELECT inline(cast(NULL AS array<struct<{self.schema}>>)) LIMIT 0"
            )
        rows = load([paths[0] for paths in bucket_paths])
        if change_paths := [path for paths in bucket_paths for path in paths[1:]]:
            changes = load(change_paths)
            if self.sift:
                unchanged = bloom_anti_join(rows, changes, *self.keys)
            else:
                unchanged = rows.join(
                    distinct_keys(changes, *self.keys), self.keys, "left_anti"
                )
            if any(len(paths) > 2 for paths in bucket_paths):
                latest_version = F.max("_version").over(Window.partitionBy(*self.keys))
                changes = (
                    changes.withColumn("_newest", latest_version)
                    .filter("_version = _newest")
                    .drop("_newest")
                )
            rows = changes.unionByName(unchanged)
        return rows.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE").drop(
            TOMBSTONE_COLUMN, "_version"
        )

    def _write(
        self, rows: DataFrame, name: str, buckets: int, finish: _Transform | None = None
    ) -> list[int]:
        """Write a layer and return the ids of its non-empty buckets."""
        rows = rows.withColumn("_slot", self._slot(buckets)).selectExpr(
            "*", f"_slot div {SLOTS_PER_BUCKET} AS bucket"
        )
        write = partial(write_folders, finish=finish) if finish else write_folders
        write(rows, f"{self.folder}/{name}", ["bucket"], ["_slot", *self.keys])
        return [
            int(subfolder.partition("=")[2])
            for subfolder in files.list_subfolders(self.spark, f"{self.folder}/{name}")
        ]

    def version(self) -> int | None:
        """Return the latest committed version, if any."""
        manifest = self._contents()
        return manifest and manifest.version

    def next_version(self) -> int:
        latest = self.version()
        return 0 if latest is None else latest + 1

    def made_from(self) -> Mapping[str, str] | None:
        """Return the input metadata recorded by the latest commit."""
        manifest = self._contents()
        return manifest and manifest.made_from

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the last snapshot prior to version ``before``.

        ``near`` limits the read to the buckets of its rows, and must have the columns that ``bucket_by`` needs. Most rows
        with no match in it are dropped at scan time, matching on the keys if it has them and on its columns otherwise.
        """
        manifest = self._contents(before)
        if manifest is None or near is None:
            return self._merge(
                self._paths(enumerate(manifest.layers if manifest else []))
            )
        dtypes = dict(self._merge([]).dtypes)
        near = near.selectExpr(
            *(
                f"cast({name} AS {dtypes[name]}) AS {name}"
                for name in near.columns
                if name in dtypes
            )
        )
        slot_counts = dict(
            near.groupBy(self._slot(len(manifest.layers))).count().collect()
        )
        bucket_ids = sorted({slot // SLOTS_PER_BUCKET for slot in slot_counts})
        match_columns = (
            self.keys if set(self.keys) <= set(near.columns) else near.columns
        )

        def prefilter(rows: DataFrame) -> DataFrame:
            # If over a quarter of the slots are needed, few pages can be skipped. Older layers may have no slot column.
            if 4 * len(slot_counts) <= len(bucket_ids) * SLOTS_PER_BUCKET:
                ranges = (
                    f"_slot >= {first} AND _slot <= {last}"
                    for first, last in covering_ranges(slot_counts)
                )
                rows = rows.filter(" OR ".join(["_slot IS NULL", *ranges]))
            return bloom_prefilter(
                rows, near, *match_columns, count=sum(slot_counts.values())
            )

        return self._merge(
            self._paths((bucket, manifest.layers[bucket]) for bucket in bucket_ids),
            prefilter,
        )

    def commit(
        self,
        changes: DataFrame,
        version: int,
        made_from: Mapping[str, str] | None = None,
        finish: _Transform | None = None,
    ) -> DataFrame:
        """Commit ``changes`` as ``version`` and return them as stored. They are evaluated only once.

        A row whose optional ``_removed`` column is true is a tombstone: it only deletes older rows with its key.
        Changes may be passed in a compact form, which ``finish`` expands into table rows after they have been shuffled
        to their buckets. ``finish`` must pass through any columns that it doesn't recognize.
        """
        base = self._contents()
        if base and version < base.version:
            raise ValueError(
                f"{self.folder} is at version {base.version} and cannot go back to version {version}"
            )
        if base and version == base.version:
            base = self._contents(before=version)
        layers = base.layers if base else [[] for _ in range(self._buckets_if_new)]
        name = f"{version:010}-changes"
        changed_buckets = self._write(
            changes.selectExpr("*", f"{version}L AS _version"),
            name,
            len(layers),
            finish,
        )
        for bucket in changed_buckets:
            layers[bucket].append(name)
        manifest = _Manifest(
            version, self._compacted(layers, f"{version:010}-compacted"), made_from
        )
        files.write_note(
            self.spark, f"{self.folder}/{name}", _MANIFEST_FILE, manifest._asdict()
        )
        return self._merge(self._paths((bucket, [name]) for bucket in changed_buckets))

    def _compacted(self, layers: list[list[str]], name: str) -> list[list[str]]:
        """Compact due buckets into layer ``name``, prioritizing those with the most layers. Return the new layer lists."""
        candidates = [
            bucket
            for bucket, names in enumerate(layers)
            if len(names) > self.compact_after
        ]
        due = set(
            sorted(candidates, key=lambda bucket: -len(layers[bucket]))[
                : math.ceil(len(layers) / self.compact_after)
            ]
        )
        if not due:
            return layers
        non_empty = self._write(
            self._merge(self._paths((bucket, layers[bucket]) for bucket in due)),
            name,
            len(layers),
        )
        compacted = {bucket: [name] if bucket in non_empty else [] for bucket in due}
        return [compacted.get(bucket, names) for bucket, names in enumerate(layers)]

    def combine(
        self, rows: DataFrame, version: int, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Merge ``rows`` with the existing rows for their keys using ``merge_fn``, then upsert and return the result."""
        if not self._contents(before=version):
            return self.commit(merge_fn(rows), version)
        with held(rows, "arrived") as incoming:
            existing = self.read(version, near=incoming).join(
                incoming, self.keys, "left_semi"
            )
            return self.commit(
                merge_fn(incoming.union(existing.select(*incoming.columns))), version
            )

    def add_new(self, rows: DataFrame, version: int) -> DataFrame:
        """Deduplicate ``rows``, then insert and return those whose keys are not in the previous version."""
        if not self._contents(before=version):
            return self.commit(rows.distinct(), version)
        with held(rows.distinct(), "arrived") as incoming:
            return self.commit(
                incoming.join(
                    self.read(version, near=incoming), self.keys, "left_anti"
                ),
                version,
            )

    def exchange(self, old: DataFrame, new: DataFrame, version: int) -> DataFrame:
        """Commit and return only the diff from the stored rows ``old`` to ``new``. Requires one row per key."""
        return self.commit(self.difference(old, new), version)

    def difference(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Compute the upserts and tombstones that ``exchange`` would commit. Each side is shuffled once."""
        value_columns = [name for name in old.columns if name not in self.keys]
        previous = old.selectExpr(
            *self.keys,
            "true AS _was",
            *(f"{name} AS _old_{name}" for name in value_columns),
        )
        joined = new.selectExpr(*old.columns, "true AS _is").join(
            previous, self.keys, "full"
        )
        is_unchanged = " AND ".join(
            ["_is <=> _was", *(f"{name} <=> _old_{name}" for name in value_columns)]
        )
        exprs = (
            f"if(_is, {name}, _old_{name}) AS {name}" if name in value_columns else name
            for name in old.columns
        )
        return joined.filter(f"NOT ({is_unchanged})").selectExpr(
            *exprs, f"_is IS NULL AS {TOMBSTONE_COLUMN}"
        )

    def superseded(self, also_kept: Iterable[int] = ()) -> list[str]:
        """List the folders that a retention job can safely delete.

        Retains the current version, the versions in ``also_kept``, and the previous version, which a retried commit needs.
        """
        if (latest := self.version()) is None:
            return []
        retained = list(
            filter(
                None,
                (
                    self._contents(before=version + 1)
                    for version in (latest, latest - 1, *also_kept)
                ),
            )
        )
        live_paths = {
            path
            for manifest in retained
            for paths in self._paths(enumerate(manifest.layers))
            for path in paths
        }
        live_layers = {path.rpartition("/")[0] for path in live_paths}
        live_layers |= {
            f"{self.folder}/{manifest.version:010}-changes" for manifest in retained
        }
        folders = []
        for name in files.list_subfolders(self.spark, self.folder):
            if (layer := f"{self.folder}/{name}") in live_layers:
                folders += [
                    f"{layer}/{bucket}"
                    for bucket in files.list_subfolders(self.spark, layer)
                ]
            elif name[:10].isdigit() and int(name[:10]) <= latest:
                folders.append(layer)
        return [folder for folder in folders if folder not in live_paths]
