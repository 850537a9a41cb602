"""Split oversized buckets by resegmenting their lines around the positions where they differ.

Lines generated from one template share every segment within its fixed text. By the pigeonhole principle, ``k`` edits
leave at least one of ``k + 1`` segments unchanged, wherever the boundaries are. Indexed lines of the same bucket and
length are therefore resegmented so that each segment has an equal share of the total character rarity. Poor
boundaries cost extra comparisons but never miss a matching pair.

Inputs have the UTF-8 ``line``, its ``key``, its ``length`` and the number of ``edits`` allowed for that length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregauge.llm import buckets
from caregauge.llm.edit_distance import bind_once
from caregauge.llm.workspace import Store

# Spark scans a string to locate a character. Fixed-width UTF-32 allows direct access by byte offset.
BYTES_PER_CHAR = 4
# Minimum weight per character, so that lines with no rare content are split evenly.
_MIN_RARITY = 1e-6


def _encode_utf32(line: Column) -> Column:
    return F.encode(line.cast("string"), "UTF-32")


def _utf32_substring(utf32: Column, start: Column, length: Column | int) -> Column:
    return F.substring(utf32, start * BYTES_PER_CHAR + 1, length * BYTES_PER_CHAR)


def segment_hashes(
    line: Column, boundaries: Column, length_diff: Column | None = None
) -> Column:
    """Hash the segments of a line between consecutive ``boundaries``.

    If ``length_diff`` (this line's length minus the indexed lines' length) is given, hash every substring a segment
    could have shifted to. The shift is bounded by the number of preceding segments, and the remaining length
    difference by the number of following segments.
    """
    edits = F.size(boundaries) - 2

    def hash_segment(utf32: Column, index: Column) -> Column:
        shifts = F.array(F.lit(0))
        if length_diff is not None:
            shifts = F.sequence(
                F.greatest(-index, length_diff - edits + index),
                F.least(index, length_diff + edits - index),
            )
        start = boundaries[index]
        length = boundaries[index + 1] - boundaries[index]
        return F.transform(
            shifts,
            lambda shift: F.xxhash64(
                index, _utf32_substring(utf32, start + shift, length)
            ),
        )

    def hash_all_segments(utf32: Column) -> Column:
        return F.flatten(
            F.transform(
                F.sequence(F.lit(0), edits), lambda index: hash_segment(utf32, index)
            )
        )

    return F.array_distinct(bind_once(_encode_utf32(line), hash_all_segments))


def choose_segment_boundaries(indexed_lines: DataFrame, max_edits: int) -> DataFrame:
    """Compute segment boundaries (``cuts``), from 0 to the line length, for each ``bucket`` of equal-length lines.

    A character's rarity is based on the frequency of its surrounding trigram at any position in the bucket, so fixed
    text has negligible weight even when shifted by a variable-width field.
    """

    def hash_trigrams(utf32: Column) -> Column:
        positions = F.sequence(F.lit(0), F.col("length") - 1)
        return F.transform(
            positions,
            lambda pos: F.xxhash64(
                _utf32_substring(utf32, F.greatest(pos - 1, F.lit(0)), 3)
            ),
        )

    group_keys = ["bucket", "edits"]
    trigrams = indexed_lines.select(
        *group_keys,
        F.posexplode(bind_once(_encode_utf32(F.col("line")), hash_trigrams)).alias(
            "place", "trigram"
        ),
    )
    trigrams = trigrams.groupBy(*group_keys, "place", "trigram").count()
    # In both windows, each partition holds at most one row per character position.
    trigrams = trigrams.withColumn(
        "anywhere", F.sum("count").over(Window.partitionBy("bucket", "trigram"))
    )
    rarity_expr = f"greatest(log(sum(count)) - sum(count * log(anywhere)) / sum(count), {_MIN_RARITY}) AS rarity"
    positions, by_bucket = trigrams.groupBy(*group_keys, "place").agg(
        F.expr(rarity_expr)
    ), Window.partitionBy("bucket")
    cumulative_share = (
        F.sum("rarity").over(by_bucket.orderBy("place")) - F.col("rarity") / 2
    ) / F.sum("rarity").over(by_bucket)
    positions = positions.withColumn(
        "part", F.least(F.floor(cumulative_share * (F.col("edits") + 1)), "edits")
    )
    boundaries = F.array(
        *(F.count_if(F.col("part") < part).cast("int") for part in range(max_edits + 2))
    )
    return (
        positions.groupBy(*group_keys)
        .agg(F.slice(boundaries, 1, F.col("edits") + 2).alias("cuts"))
        .drop("edits")
    )


def resegmented(
    oversized_buckets: DataFrame, lines: DataFrame, max_edits: int, store: Store
) -> DataFrame:
    """Split buckets so that any ``left`` and ``right`` lines within the allowed edit distance still share a bucket.

    Each entry has a ``bucket``, a ``key`` and a ``weight``. Other columns pass through unchanged.
    """
    other_columns = [
        name for name in oversized_buckets.columns if name not in ("bucket", "right")
    ]
    entries = store(
        oversized_buckets.join(lines.select("key", "line", "length", "edits"), "key"),
        "crowds",
    )
    entries = entries.withColumn(
        "excess", F.expr("explode(if(left, sequence(-edits, edits), array(0)))")
    ).withColumns(
        {
            "bucket": F.expr("xxhash64(bucket, length - excess)"),
            "right": F.expr("right AND excess = 0"),
        }
    )
    bucket_sizes = entries.groupBy("bucket").agg(F.sum("weight").alias("size"))
    boundaries = store(
        choose_segment_boundaries(entries.filter("right"), max_edits).join(
            bucket_sizes, "bucket"
        ),
        "cuts",
    )
    entries = buckets.join_bucket_stats(entries, boundaries).filter(
        "abs(excess) <= size(cuts) - 2"
    )

    def tag_hashes(index_hashes: Column) -> Column:
        probe_hashes = F.when(
            F.col("left"), segment_hashes(F.col("line"), F.col("cuts"), F.col("excess"))
        ).otherwise(index_hashes)
        return F.transform(
            probe_hashes,
            lambda x: F.struct(
                x.alias("hash"), F.array_contains(index_hashes, x).alias("own")
            ),
        )

    hashes = bind_once(
        F.when(F.col("right"), segment_hashes(F.col("line"), F.col("cuts"))), tag_hashes
    )
    entries = entries.select("bucket", *other_columns, F.inline(hashes))
    return entries.selectExpr(
        "xxhash64(bucket, hash) AS bucket", *other_columns, "own IS TRUE AS right"
    )
