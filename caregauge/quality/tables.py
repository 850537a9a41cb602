"""Completeness and referential integrity checks for the source tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.sources.schemas import SOURCE_TABLES
from caregauge.sources.tables import Site

# (child table, join key, parent table) for each relationship that the audit joins on.
FOREIGN_KEYS = (
    ("visits", "location_id", "locations"),
    ("visits", "service_id", "services"),
    ("location_labels", "location_id", "locations"),
    ("clinical_documents", "visit_id", "visits"),
    ("observation_entries", "document_id", "clinical_documents"),
    ("observation_entries", "item_id", "observation_items"),
    ("observation_entries", "observation_id", "text_observations"),
    ("list_values", "entry_id", "observation_entries"),
)


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Return total, duplicate, null and blank row counts for each column of a table, using a single scan."""

    def count_where(condition: str) -> str:
        return f"coalesce(sum(if({condition}, _copies, 0)), 0)"

    profiles_sql = ", ".join(f"""struct(
            '{column}' AS column_name,
            {count_where("true")} AS row_count,
            {count_where("true")} - count(*) AS repeated_rows,
            {count_where(f"{column} IS NULL")} AS null_rows,
            {count_where(f"trim({column}) = ''") if dtype == "string" else "0L"} AS blank_rows
        )""" for column, dtype in df.dtypes)
    distinct_rows = df.groupBy(*df.columns).agg(F.expr("count(*) AS _copies"))
    return distinct_rows.selectExpr(f"array({profiles_sql}) AS found").selectExpr(
        f"'{table_name}' AS table_name", "inline(found)"
    )


def profile_sources(site: Site) -> DataFrame:
    """Profile every source table. Raise ``SourceError`` if a table doesn't have its declared columns."""
    site.open(*SOURCE_TABLES)
    return reduce(
        DataFrame.union, (profile_table(site[name], name) for name in SOURCE_TABLES)
    )


def broken_links(site: Site) -> DataFrame:
    """For each foreign key, count the child rows with a null key and those with no matching parent.

    All child and parent keys are unioned and aggregated by id. Unlike a join, this allows
    map-side aggregation, so a null or default id on most rows causes no skew.
    """
    site.open(
        *{table for child, _, parent in FOREIGN_KEYS for table in (child, parent)}
    )
    placeholder_rows = site.spark.range(len(FOREIGN_KEYS), numPartitions=1)
    key_dfs = [
        placeholder_rows.selectExpr(
            "int(id) AS link", "bigint(NULL) AS id", "false AS is_child"
        )
    ]
    for fk_index, (child, column, parent) in enumerate(FOREIGN_KEYS):
        key_dfs += [
            site[child].selectExpr(str(fk_index), column, "true"),
            site[parent].selectExpr(str(fk_index), column, "false"),
        ]
    key_stats = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("id", "link")
        .agg(
            F.expr("count_if(is_child) AS children"),
            F.expr("id IS NOT NULL AND every(is_child) AS orphaned"),
        )
    )
    counts = key_stats.groupBy("link").agg(
        F.expr("sum(children) AS row_count"),
        F.expr("sum(if(id IS NULL, children, 0)) AS null_rows"),
        F.expr("sum(if(orphaned, children, 0)) AS orphan_rows"),
        F.expr("count_if(orphaned) AS orphan_ids"),
    )
    tables, columns = (
        ", ".join(f"'{foreign_key[i]}'" for foreign_key in FOREIGN_KEYS) for i in (0, 1)
    )
    return counts.selectExpr(
        f"array({tables})[link] AS child_table",
        f"array({columns})[link] AS child_column",
        "* EXCEPT (link)",
    )
