"""Support for streaming source tables and persisting the results in versioned tables.

These streams have no watermark: charting can be months late, and late rows must not be dropped.
State is therefore unbounded, so it is kept in stored tables rather than in executor memory.
Each micro-batch is committed with its batch id as the version, so replaying a batch after a restart
is idempotent. A batch reads only the buckets of those tables that its rows hash to.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from caregauge.sources import files
from caregauge.sources.provenance import fingerprint
from caregauge.sources.schemas import TABLES, to_ddl
from caregauge.sources.tables import Site, table_path
from caregauge.sources.versioned import VersionedTable


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. A stream processes the available files and stops, or polls if ``every`` is set (e.g. "1 minute")."""

    files_per_batch: int | None = None
    every: str | None = None


@dataclass(frozen=True)
class StreamContext:
    """The inputs, output location and trigger settings of a streaming job.

    Rows arrive as new Parquet files in the tables under ``source``; ``site`` provides the static tables.
    ``output`` holds the job's checkpoint and tables, and rerunning with the same ``output`` resumes the job.
    """

    site: Site
    source: str
    output: str
    pace: TriggerConfig = TriggerConfig()

    def arriving(self, name: str) -> DataFrame:
        """Read a source table as a stream with its declared schema. Any existing files must match that schema."""
        spark = self.site.spark
        path = table_path(self.source, name)
        schema = to_ddl(TABLES[name])
        is_folder = files.is_folder(spark, path)
        if not is_folder or spark.read.schema(schema).parquet(path).inputFiles():
            self.site.open(name)
        reader = spark.readStream.schema(schema)
        if self.pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.pace.files_per_batch)
        # By default, Spark ignores files more than a week older than the newest one.
        reader = reader.option("maxFileAge", "36500d")
        # The file source requires a folder or a glob, so a single file is passed as a glob.
        return reader.parquet(path if is_folder else f"{path[:-1]}[{path[-1]}]").select(
            *TABLES[name]
        )

    def table(
        self, name: str, schema: str, keys: Sequence[str], bucket_by: Sequence[str] = ()
    ) -> VersionedTable:
        return VersionedTable(
            self.site.spark, f"{self.output}/{name}", schema, keys, bucket_by
        )

    def index(
        self,
        name: str,
        schema: str,
        key: str,
        sources: Sequence[str],
        build: Callable[[Site], DataFrame],
    ) -> VersionedTable:
        """Materialize the result of ``build`` over the static tables ``sources``, for batches to look up by ``key``.

        The index persists across runs and is rebuilt only when the source files or the policy change.
        """
        self.site.open(*sources)
        fingerprints = {source: self.site.fingerprint(source) for source in sources}
        fingerprints["policy"] = fingerprint(self.site.policy)
        table = self.table(name, schema, [key])
        if table.made_from() != fingerprints:
            table.commit(build(self.site), 0, made_from=fingerprints)
        return table

    def run(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, int], object]
    ) -> None:
        """Call ``write_batch`` with each micro-batch and its id until the stream catches up or, if polling, is stopped."""
        writer = stream_df.writeStream.foreachBatch(write_batch)
        interval = self.pace.every
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        query = writer.option("checkpointLocation", f"{self.output}/checkpoint").start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
