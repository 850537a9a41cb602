"""Fuzzy line deduplication by edit distance, using only built-in Spark functions.

Based on Li, Deng, Wang and Feng, "Pass-Join: A Partition-based Method for Similarity Joins" (2011). Given
``k + 1`` segments of a line, ``k`` edits leave at least one intact, with no more edits than segments on
either side of it. Each line is therefore indexed by its segments and probes the index with the few substrings
that a segment could have shifted to. The index is partitioned into length bands, and later segments are
anchored at the end of the line, so one probe covers every length in a band. ``k`` grows with line length.
When it is 0, the only segment is the whole line, which is how exact duplicates of any length are found.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregauge.llm import buckets
from caregauge.llm.documents import (
    DIGEST_KEY,
    DOCUMENT_KEY,
    digest_columns,
    select_keyed_text,
    join_document_text,
    apply_findings,
)
from caregauge.llm.edit_distance import (
    bind_once,
    character_parities,
    edit_distance,
    may_be_within_edit_limit,
)
from caregauge.llm.resegmenting import BYTES_PER_CHAR, resegmented
from caregauge.llm.workspace import Store, workspace
from caregauge.operators.joins import salted_join
from caregauge.session import setting
from caregauge.sources.storage import materialize

MAX_EDITS = 3
CHARACTERS_PER_EDIT = 13
BLOCK_SIZE = 256
# A line's weight towards the block size increases by one per this many characters.
CHARACTERS_PER_WEIGHT = 4096
# Factor by which the searched share of a skewed bucket's index grows with each pass.
SEARCH_GROWTH_FACTOR = 16
_WHITE_SPACE = " \t\n\v\f\r"


def _min_band_bits(max_edits: int) -> int:
    """Return log2 of the minimum band width, which keeps lengths within ``max_edits`` in the same or adjacent bands."""
    return max_edits.bit_length() + 1


def _allowed_edits_sql(length: str, max_edits: int, per_edit: int) -> str:
    return f"int(least(({length}) div {per_edit}, {max_edits}))"


def _segment_bytes_sql(length: str, max_edits: int, per_edit: int) -> str:
    """Build SQL for the segment size in bytes of a length band, which starts at ``length`` with its low bits cleared.

    The band's shortest line must fit as many segments as its longest line requires.
    """
    band_bits = f"greatest(length(bin({length})) - 3, {_min_band_bits(max_edits)})"
    band_min_length = f"greatest(shiftleft(shiftright({length}, {band_bits}), {band_bits}), {per_edit})"
    band_max_edits = _allowed_edits_sql(
        f"({length}) | (shiftleft(1, {band_bits}) - 1)", max_edits, per_edit
    )
    return f"int({band_min_length} div ({band_max_edits} + 1)) * {BYTES_PER_CHAR}"


def _signatures_sql(size: str, max_edits: int, moved: bool) -> str:
    """Build SQL that hashes a line's ``size``-byte segments or, if ``moved``, the substrings they could shift to.

    Segments alternate between the start and end of the line. Those not required by its ``edits`` limit are null.
    """
    hashes = []
    for segment in range(max_edits + 1):
        offset, from_end = divmod(segment, 2)
        start = (
            f"length(wide) - {offset + 1} * {size}"
            if from_end
            else f"{offset} * {size}"
        )
        starts = [
            f"{start} + {shift * BYTES_PER_CHAR + 1}"
            for shift in range(-offset, offset + 1)
            if bool(shift) == moved
        ]
        hashes += [
            f"if(edits < {segment}, NULL, xxhash64({segment}, substring(wide, {pos}, {size})))"
            for pos in starts
        ]
    return f"CAST(array({', '.join(hashes)}) AS array<long>)"


def _compute_line_signatures(
    documents: DataFrame, max_edits: int, per_edit: int
) -> DataFrame:
    """Compute ``signatures`` for each non-blank line and drop its text. The first ``segments`` are segment hashes."""
    # Explode the version together with the lines; otherwise the generated code rehashes the text for every line.
    lines = select_keyed_text(documents).withColumn("line", F.split("text", "\n"))
    lines = lines.withColumn("version", F.array_repeat("version", F.size("line")))
    lines = lines.selectExpr("doc", "posexplode(arrays_zip(version, line))").selectExpr(
        "doc", "pos AS number", "col.*"
    )
    lines = lines.filter(F.ltrim("line", F.lit(_WHITE_SPACE)) != "").withColumn(
        "length", F.length("line")
    )
    # A line near the lower bound of its band is also assigned to the band below, so it can match shorter lines.
    lines = lines.selectExpr(
        "*",
        "encode(line, 'UTF-32') AS wide",
        f"{_allowed_edits_sql('length', max_edits, per_edit)} AS edits",
        f"{_segment_bytes_sql('length', max_edits, per_edit)} AS size",
        f"{_segment_bytes_sql(f'greatest(length - {max_edits}, 0)', max_edits, per_edit)} AS size_below",
    )

    def band_signatures_sql(moved: bool) -> str:
        own_band = _signatures_sql("size", max_edits, moved)
        lower_band = _signatures_sql("size_below", max_edits, moved)
        return f"{own_band}, if(size_below = size, array(), {lower_band})"

    signatures = f"array_except(concat({band_signatures_sql(moved=False)}, {band_signatures_sql(moved=True)}), array(bigint(NULL)))"
    return lines.select(
        F.struct(*DOCUMENT_KEY, "number").alias("place"),
        *digest_columns("line"),
        "length",
        F.expr(f"if(edits = 0, NULL, {signatures}) AS signatures"),
        F.expr("if(size_below = size, 1, 2) * (edits + 1) AS segments"),
    )


def _build_bucket_entries(distinct_lines: DataFrame) -> DataFrame:
    """Explode signatures into bucket entries. Every entry probes its bucket; segment entries are also ``indexed``."""
    exploded = distinct_lines.selectExpr("*", "posexplode(signatures) AS (nth, bucket)")
    return exploded.selectExpr(
        "bucket",
        "key",
        "nth < segments AS indexed",
        f"int(1 + length div {CHARACTERS_PER_WEIGHT}) AS weight",
    )


def _fetch_candidate_lines(
    documents: DataFrame, distinct_lines: DataFrame, members: DataFrame, store: Store
) -> DataFrame:
    """Fetch the text of the lines that share a bucket, each from the document where it first occurs.

    Very long lines are too costly to split into characters, so their ``parities`` are null and prune no pairs.
    """
    lookups = distinct_lines.join(members.select("key"), "key", "left_semi")
    lookups = lookups.groupBy("first.doc", "first.version").agg(
        F.collect_list(
            F.struct(
                "key",
                "first",
                "length",
                "copies",
                F.expr("slice(signatures, 1, segments) AS segments"),
            )
        ).alias("wanted")
    )
    candidates_with_text = bind_once(
        F.split("text", "\n"),
        lambda lines: F.transform(
            "wanted",
            lambda entry: entry.withField(
                "line", lines[entry["first"]["number"]].cast("binary")
            ),
        ),
    )
    lines = (
        join_document_text(documents, store(lookups, "wanted"))
        .select(F.inline(candidates_with_text))
        .dropDuplicates(["key"])
    )
    parities = character_parities(F.col("line").cast("string"))
    return lines.withColumn(
        "parities", F.when(F.col("length") <= CHARACTERS_PER_WEIGHT, parities)
    )


def _matched_in(tiles: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``key`` of each left line that is within the edit limit of an earlier right line in its tile.

    A pair that shares several segments is verified only in the lowest of those buckets.
    """

    def is_near_duplicate(line: Column, other: Column) -> Column:
        length_diff = line["length"] - other["length"]
        edit_limit = F.least(line["edits"], other["edits"])
        is_candidate = (F.abs(length_diff) <= edit_limit) & may_be_within_edit_limit(
            line["parities"], other["parities"], length_diff, edit_limit
        )
        shares_lower_bucket = F.arrays_overlap(
            line["lower_buckets"], other["lower_buckets"]
        )
        within_limit = (
            edit_distance(line["line"], other["line"], max_edits) <= edit_limit
        )
        return F.when(
            ~is_candidate | (other["first"] >= line["first"]) | shares_lower_bucket,
            False,
        ).otherwise(within_limit)

    def find_matches(index: Column) -> Column:
        return F.filter(
            "members",
            lambda line: line["left"]
            & F.exists(index, lambda other: is_near_duplicate(line, other)),
        )

    sorted_index = F.sort_array(F.filter("members", lambda line: line["right"]))
    return tiles.select(
        F.explode(bind_once(sorted_index, find_matches)["key"]).alias("key")
    )


def _compute_side_sizes(active: DataFrame, store: Store) -> DataFrame:
    """Sum the line weights on the probe (``left``) and index (``right``) sides of each bucket that has both."""
    sizes = active.groupBy("bucket").agg(
        F.sum("weight").alias("size"),
        F.expr("sum(weight) FILTER (WHERE left) AS left_size"),
        F.expr("sum(weight) FILTER (WHERE right) AS right_size"),
        F.max("cut_from").alias("cut_from"),
    )
    return store(sizes.dropna(subset=["left_size", "right_size"]), "sizes")


def _split_skewed_buckets(
    active: DataFrame, lines: DataFrame, max_edits: int, block_size: int, store: Store
) -> DataFrame:
    """Split skewed buckets with ``resegmented`` and return the entries with their bucket's probe and index sizes.

    A bucket is skewed if its probe side spans many blocks. A child bucket is split again while its index exceeds
    one block and is at most half the size of its parent's index (``cut_from``), so the depth is logarithmic.
    """
    can_split = (
        f"cut_from IS NULL OR right_size BETWEEN {block_size + 1} AND cut_from / 2"
    )
    is_skewed = F.expr(
        f"left_size > {SEARCH_GROWTH_FACTOR * block_size} AND ({can_split})"
    )
    active = active.withColumn("cut_from", F.lit(None).cast("long"))
    completed = []
    while True:
        sizes = _compute_side_sizes(active, store)
        with_sizes = buckets.join_bucket_stats(active.drop("cut_from"), sizes)
        completed.append(with_sizes.filter(~is_skewed))
        if sizes.filter(is_skewed).isEmpty():
            return reduce(DataFrame.unionByName, completed).drop("cut_from")
        skewed = (
            with_sizes.filter(is_skewed)
            .withColumn("cut_from", F.col("right_size"))
            .select(*active.columns)
        )
        entries = store(resegmented(skewed, lines, max_edits, store), "resegmented")
        active = store(
            buckets.filter_colliding_buckets(
                entries, store, having=F.bool_or("right")
            ).drop("size"),
            "split",
        )


def _find_near_duplicate_lines(
    members: DataFrame, lines: DataFrame, max_edits: int, block_size: int, store: Store
) -> DataFrame:
    """Return the ``key`` of each line that is within the edit limit of an earlier, non-identical line.

    One match is enough, so a skewed bucket's index is searched in growing ranges, most frequent lines first,
    and probed only by lines that are still unmatched. This keeps the cost linear for a cluster of similar lines.
    Skewed buckets are also split, so lines that share only a template are rarely compared.
    """
    members = members.join(lines.select("key", "copies"), "key").selectExpr(
        "bucket",
        "key",
        "weight",
        "size",
        "if(indexed, pmod(xxhash64(key, bucket), size) div copies, NULL) AS turn",
    )
    members = store(members, "members")
    max_rank = members.agg(F.max("turn")).first()[0] or 0
    matched, start, end = None, 0, block_size
    while start <= max_rank:
        active = members.filter(f"size > {start}").drop("size")
        if matched is None:
            active = active.withColumn("left", F.lit(True))
        else:
            active = active.join(
                matched.withColumn("left", F.lit(False)), "key", "left"
            ).fillna(True, "left")
        in_range = f"(turn >= {start} AND turn < {end}) IS TRUE"
        active = active.selectExpr(
            "bucket",
            "bucket AS segment",
            "key",
            "weight",
            "left",
            f"{in_range} AS right",
        )
        active = _split_skewed_buckets(
            active.filter("left OR right"), lines, max_edits, block_size, store
        )
        tiled = buckets.assign_grid_tiles(active, block_size)
        lower_buckets = F.expr(
            "filter(segments, own -> own < segment) AS lower_buckets"
        )
        tiled = tiled.join(lines, "key").select(
            *buckets.TILE_KEY,
            "first",
            "key",
            "length",
            "edits",
            "left",
            "right",
            lower_buckets,
            "parities",
            "line",
        )
        new_matches = _matched_in(buckets.collect_tile_members(tiled), max_edits)
        matched = store(
            (new_matches if matched is None else new_matches.union(matched)).distinct(),
            "matched",
        )
        start, end = end, end * SEARCH_GROWTH_FACTOR
    return matched


def remove_repeated_lines(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    per_edit: int = CHARACTERS_PER_EDIT,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Remove exact and near-duplicate lines, recording their zero-based line numbers in ``removed_lines``.

    Lines are split on ``\\n`` and ordered by document, then position. A line duplicates an earlier one, even a
    removed one, if their Levenshtein distance is at most one per ``per_edit`` characters of the shorter line,
    capped at ``max_edits``. There are no false negatives. Blank lines and null texts are preserved, and a document
    that loses all its lines is kept with empty text. See the ``documents`` module for how irregular rows are handled.
    """
    if max_edits < 0 or per_edit < 1:
        raise ValueError(
            f"lines cannot be compared up to {max_edits} edits, one for every {per_edit} characters"
        )
    with workspace(documents.sparkSession) as store:
        # Hash columns have too high a cardinality to benefit from Parquet dictionary encoding.
        with setting(documents.sparkSession, "parquet.enable.dictionary", "false"):
            lines = store(
                _compute_line_signatures(documents, max_edits, per_edit), "lines"
            )
            distinct_lines = lines.groupBy(*DIGEST_KEY).agg(
                F.min("place").alias("first"),
                F.count("*").alias("copies"),
                *(
                    F.first(name).alias(name)
                    for name in ("length", "signatures", "segments")
                ),
            )
            distinct_lines = store(
                distinct_lines.withColumn("key", F.monotonically_increasing_id()),
                "different",
            )
        members = store(
            buckets.filter_colliding_buckets(
                _build_bucket_entries(distinct_lines),
                store,
                having=F.bool_or("indexed"),
            ),
            "members",
        )
        candidates = store(
            _fetch_candidate_lines(documents, distinct_lines, members, store),
            "candidates",
        )
        candidates = candidates.withColumn(
            "edits", F.expr(_allowed_edits_sql("length", max_edits, per_edit))
        )
        near_duplicates = _find_near_duplicate_lines(
            members, candidates, max_edits, block_size, store
        ).withColumn("edited", F.lit(True))

        duplicates = distinct_lines.join(near_duplicates, "key", "left").filter(
            "edited OR copies > 1"
        )
        duplicates = store(
            duplicates.select(*DIGEST_KEY, "first", "copies", "edited"), "repeated"
        )
        occurrences = lines.select("place", *DIGEST_KEY)
        occurrences = salted_join(
            occurrences,
            duplicates,
            DIGEST_KEY,
            "inner",
            spread_by=["place"],
            counted_in="copies",
        )
        removed = (
            occurrences.filter("edited OR place <> first")
            .select("place.*")
            .groupBy(*DOCUMENT_KEY)
        )
        removed = materialize(
            removed.agg(F.sort_array(F.collect_set("number")).alias("removed")),
            "removed",
        )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.concat_ws("\n", F.transform(retained_indices, lambda i: lines[i]))

    return apply_findings(
        documents,
        removed,
        text=F.when(F.isnull("removed"), F.col("text")).otherwise(
            bind_once(F.split("text", "\n"), rebuild_text)
        ),
        removed_lines=F.coalesce("removed", F.array()),
    )
