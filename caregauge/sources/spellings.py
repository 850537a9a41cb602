"""Text matching that ignores case and trailing spaces while still allowing Parquet predicate pushdown.

A filter on a normalized column must evaluate every row. In practice a table has only a few spellings of any code or
name, and an IN filter on those is pushed down: row groups and pages with no match are skipped, and no row is normalized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregauge.functions.text import text_equals
from caregauge.sources.provenance import files_fingerprint

# Above this many distinct spellings, fall back to normalizing each row.
MOST_SPELLINGS = 64

_spelling_cache: dict[tuple, list[str]] = {}


def build_spelling_filter(rows: DataFrame, column: str, literal: str) -> Column:
    """Build a filter equivalent to ``text_equals``, valid only for the given ``rows``.

    Collecting the spellings scans the column once. They are cached per application until the input files change.
    """
    normalized_match = text_equals(column, literal)
    if not (files_digest := files_fingerprint(rows)):
        return normalized_match
    key = (files_digest, rows.semanticHash(), column, literal)
    if key not in _spelling_cache:
        spellings_df = (
            rows.filter(normalized_match)
            .select(column)
            .distinct()
            .limit(MOST_SPELLINGS + 1)
        )
        _spelling_cache[key] = sorted(row[0] for row in spellings_df.collect())
    return (
        F.col(column).isin(_spelling_cache[key])
        if 0 < len(_spelling_cache[key]) <= MOST_SPELLINGS
        else normalized_match
    )
