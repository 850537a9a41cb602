"""Bucketed layout of the source tables, for sites that run many jobs on them.

Each join between a visit and its answers uses a different key and so needs a shuffle. This layout propagates the visit
id to entries, values and texts once, and buckets all five tables by it. A single task can then find all answers for
a bucket's visits. Rows within a bucket are sorted by admission date to enable Parquet data skipping.

A bucket can't be split, so the rows of skewed visits are stored in unbucketed tables, along with orphaned rows,
and use regular joins.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame

from caregauge.operators.joins import distinct_keys
from caregauge.session import run_concurrently
from caregauge.sources.admission_ranges import RANGE_COLUMNS
from caregauge.sources.schemas import PARENTS, TABLES
from caregauge.sources.storage import materialize
from caregauge.sources.tables import (
    BY_VISIT_TABLES,
    SKEWED_VISITS_TABLE,
    UNBUCKETED_TABLES,
    POLICY_TABLE,
    Site,
)

MAX_ROWS_PER_VISIT = 2_000


def _with_visit_keys(site: Site) -> dict[str, DataFrame]:
    """Return the five tables with ``_visit`` and ``_day`` added: the id and admission date of each row's visit, if any.

    A text observation appears once for each visit that references it.
    """
    keyed_tables = {
        "visits": site["visits"].selectExpr(
            "*", "visit_id AS _visit", "to_date(admit_ts) AS _day"
        )
    }
    for name, (parent, join_key) in PARENTS.items():
        parent_keys = distinct_keys(
            keyed_tables[parent].filter(
                f"_visit IS NOT NULL AND {join_key} IS NOT NULL"
            ),
            join_key,
            "_visit",
            "_day",
        )
        keyed_tables[name] = materialize(
            site[name].join(parent_keys, join_key, "left"), name
        )
    return keyed_tables


def _find_skewed_visits(keyed_tables: dict[str, DataFrame], max_rows: int) -> DataFrame:
    child_rows = reduce(
        DataFrame.union, (keyed_tables[name].select("_visit") for name in PARENTS)
    )
    return materialize(
        child_rows.dropna().groupBy("_visit").count().filter(f"count > {max_rows}"),
        "crowded",
    )


def load_into_catalog(
    site: Site,
    database: str,
    buckets: int,
    most_rows_per_visit: int = MAX_ROWS_PER_VISIT,
) -> Site:
    """Copy the tables into ``database``, where they must not exist yet, and return a site backed by that database.

    Every table keeps its name and all its rows, including duplicates and orphans. Three become views over
    a bucketed and an unbucketed table. Size ``buckets`` as you would the number of shuffle partitions.
    """
    spark = site.spark
    site.open(*TABLES)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if existing_tables := [
        name for name in TABLES if spark.catalog.tableExists(f"{database}.{name}")
    ]:
        raise FileExistsError(
            f"{database} already has {', '.join(existing_tables)} and is left as it is"
        )
    keyed_tables = _with_visit_keys(site)
    skewed_visits = _find_skewed_visits(keyed_tables, most_rows_per_visit)

    def save_table(df: DataFrame, table: str) -> None:
        df.write.format("parquet").saveAsTable(f"{database}.{table}")

    def save_bucketed(df: DataFrame, source_table: str, target_table: str) -> None:
        extra_columns = (
            [] if "visit_id" in TABLES[source_table] else ["_visit AS visit_id"]
        )
        df = df.selectExpr(
            *TABLES[source_table],
            *extra_columns,
            *(f"_day AS {bound}" for bound in RANGE_COLUMNS),
        )
        writer = (
            df.repartition(buckets, "visit_id")
            .write.bucketBy(buckets, "visit_id")
            .sortBy(RANGE_COLUMNS[0], "visit_id")
        )
        writer.format("parquet").saveAsTable(f"{database}.{target_table}")

    def copy_table(name: str) -> None:
        if name in BY_VISIT_TABLES:
            non_skewed_rows = (
                keyed_tables[name]
                .filter("_visit IS NOT NULL")
                .join(skewed_visits, "_visit", "left_anti")
            )
            save_bucketed(non_skewed_rows, name, BY_VISIT_TABLES[name])
        if name in UNBUCKETED_TABLES:
            orphan_rows = keyed_tables[name].filter("_visit IS NULL")
            skewed_rows = keyed_tables[name].join(skewed_visits, "_visit", "left_semi")
            save_table(
                orphan_rows.unionByName(skewed_rows).select(*TABLES[name]),
                UNBUCKETED_TABLES[name],
            )
            selects = (
                f"SELECT {', '.join(TABLES[name])} FROM {database}.{table_map[name]}"
                for table_map in (BY_VISIT_TABLES, UNBUCKETED_TABLES)
            )
            spark.sql(f"CREATE VIEW {database}.{name} AS {' UNION ALL '.join(selects)}")
        else:
            save_table(site[name], name)

    run_concurrently(
        spark, [partial(copy_table, name) for name in TABLES if name != "visits"]
    )
    if not skewed_visits.isEmpty():
        save_table(skewed_visits.toDF("visit_id", "row_count"), SKEWED_VISITS_TABLE)
    save_table(spark.sql("SELECT ? AS policy", [site.policy.to_json()]), POLICY_TABLE)
    # Write visits last, so that no audit can run on an incomplete load.
    save_bucketed(keyed_tables["visits"], "visits", "visits")
    return Site.from_catalog(spark, database)
