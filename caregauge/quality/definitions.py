"""Generated SQL for the checks that apply the same query to many columns."""

from caregauge.quality.tables import FOREIGN_KEYS
from caregauge.sources.schemas import SOURCE_TABLES

COLUMN_PROFILES = "UNION ALL".join(f"""
    SELECT
        '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
        count(*) - count({column}) AS null_rows,
        count(*) FILTER (trim({column}::VARCHAR, ' ') = '') AS blank_rows
    FROM {table}
    """ for table, columns in SOURCE_TABLES.items() for column in columns)

LINK_COUNTS = "UNION ALL".join(f"""
    SELECT
        '{child}' AS child_table, '{column}' AS child_column, count(*) AS row_count,
        count(*) - count(c.{column}) AS null_rows,
        count(c.{column}) FILTER (p.{column} IS NULL) AS orphan_rows,
        count(DISTINCT c.{column}) FILTER (p.{column} IS NULL) AS orphan_ids
    FROM {child} c
    LEFT JOIN (SELECT DISTINCT {column} FROM {parent}) p ON p.{column} = c.{column}
    """ for child, column, parent in FOREIGN_KEYS)
