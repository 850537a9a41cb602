import math
import random
import string
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from caregauge.llm import batches, line_dedup, queries
from caregauge.llm.edit_distance import (
    character_parities,
    edit_distance,
    may_be_within_edit_limit,
)
from caregauge.llm.line_dedup import remove_repeated_lines
from caregauge.llm.resegmenting import choose_segment_boundaries, segment_hashes
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    by_id,
    corpus,
    generate_text,
    records,
    table,
)

LETTERS = "abéè€😀😁 "


def edited(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", rng.choice(LETTERS)])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def within(left: str, right: str, max_edits: int) -> bool:
    prefix_length = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    left, right = left[prefix_length:], right[prefix_length:]
    if (
        not left
        or not right
        or abs(len(left) - len(right)) > max_edits
        or not max_edits
    ):
        return max(len(left), len(right)) <= max_edits
    return any(
        within(left[a:], right[b:], max_edits - 1) for a, b in ((1, 1), (1, 0), (0, 1))
    )


def reference_line_dedup(
    rows: list[tuple], max_edits: int, chars_per_edit: int
) -> dict:
    seen, texts = [], {}
    for doc_id, text in rows:
        retained_lines = []
        for line in text.split("\n"):
            candidates = (
                prev
                for prev in seen
                if abs(len(prev) - len(line)) <= max_edits and prev.strip()
            )
            matches = (
                within(
                    line,
                    prev,
                    min(
                        max_edits,
                        len(line) // chars_per_edit,
                        len(prev) // chars_per_edit,
                    ),
                )
                for prev in candidates
            )
            if not line.strip() or not any(matches):
                retained_lines.append(line)
            seen.append(line)
        texts[doc_id] = "\n".join(retained_lines)
    return texts


@pytest.mark.parametrize("limit", [0, 1, 2, 3, 12])
def test_banded_edit_distance_matches_levenshtein_up_to_limit(spark, limit):
    rng = random.Random(limit)
    texts = [
        "".join(
            rng.choices(
                LETTERS[: rng.randint(2, 8)], k=rng.choice([0, 1, 2, 7, 8, 9, 25, 70])
            )
        )
        for _ in range(3000)
    ]
    pairs_df = table(
        spark,
        "one string, other string",
        [(text, edited(text, rng.randint(0, 2 * limit + 2), rng)) for text in texts],
    )
    expected = F.least(F.levenshtein("one", "other"), F.lit(limit + 1))
    assert (
        pairs_df.filter(
            ~edit_distance(F.col("one"), F.col("other"), limit).eqNullSafe(expected)
        ).take(3)
        == []
    )


def test_parity_filter_prunes_most_distant_pairs_without_false_negatives(spark):
    rng = random.Random(0)
    texts = [
        generate_text(n, 8) + "".join(rng.choices(string.printable, k=20))
        for n in range(1000)
    ]
    rows = [(text, edited(text, rng.randint(0, 3), rng), True) for text in texts]
    rows += [
        (left[:40], right[:40], False)
        for left, right in pairwise(text[::-1] for text in texts)
    ]
    left, right = F.col("one"), F.col("other")
    is_candidate = may_be_within_edit_limit(
        character_parities(left),
        character_parities(right),
        F.length(left) - F.length(right),
        3,
    )
    pairs_df = table(spark, "one string, other string, close boolean", rows)
    candidate_counts = dict(
        pairs_df.groupBy("close").agg(F.count_if(is_candidate)).collect()
    )
    assert candidate_counts[True] == 1000 and candidate_counts[False] < 10


@pytest.mark.parametrize("limit", [0, 1, 3])
def test_segment_hashes_match_all_close_pairs_for_any_boundaries_and_few_distant_pairs(
    spark, limit
):
    rng = random.Random(limit)
    texts = [
        "".join(rng.choices(string.ascii_letters + LETTERS, k=40)) for _ in range(1000)
    ]
    random_boundaries = (
        [0, *sorted(rng.choices(range(41), k=limit)), 40] for _ in texts
    )
    rows = [
        (text, edited(text, limit, rng), boundaries, True)
        for text, boundaries in zip(texts, random_boundaries)
    ]
    rows += [
        (*pair, list(range(0, 41, 40 // (limit + 1))), False)
        for pair in pairwise(texts)
    ]
    left = F.col("one")
    right = F.col("other")
    boundaries = F.col("cuts")
    shares_segment = F.arrays_overlap(
        segment_hashes(left, boundaries),
        segment_hashes(right, boundaries, F.length(right) - F.length(left)),
    )
    pairs_df = table(
        spark, "one string, other string, cuts array<int>, close boolean", rows
    )
    match_counts = dict(
        pairs_df.groupBy("close").agg(F.count_if(shares_segment)).collect()
    )
    assert match_counts[True] == 1000 and match_counts[False] < 10


def test_segment_boundaries_split_variable_template_fields(spark):
    rng = random.Random(0)
    texts = [
        f"Session {rng.getrandbits(32):08x} was closed by node {rng.getrandbits(32):08x} ok"
        for _ in range(500)
    ]
    lines_df = table(
        spark,
        "bucket long, edits int, length int, line string",
        [(0, 3, len(text), text) for text in texts],
    )
    start, first_field_split, middle_split, second_field_split, end = (
        choose_segment_boundaries(lines_df, 3).first().cuts
    )
    assert (start, first_field_split, second_field_split, end) == (
        0,
        12,
        40,
        47,
    ) and 16 <= middle_split <= 36


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs across all tiles for each pass."""
    pair_counts = []
    original_matched_in = line_dedup._matched_in

    def spy_matched_in(tiles_df, max_edits):
        side_sizes = (
            F.size(F.filter(f"members.{side}", lambda is_on_side: is_on_side))
            for side in ("left", "right")
        )
        pair_counts.append(tiles_df.agg(F.sum(math.prod(side_sizes))).first()[0] or 0)
        return original_matched_in(tiles_df, max_edits)

    monkeypatch.setattr(line_dedup, "_matched_in", spy_matched_in)
    return pair_counts


def test_finds_all_duplicates_in_templates_with_variable_width_fields(spark, compared):
    rng = random.Random(1)

    def generate_field(*widths: int) -> str:
        return "".join(rng.choices("0123456789abcdé😀", k=rng.choice(widths)))

    lines = [
        f"The request of {generate_field(2, 6)} for item {generate_field(16)} took {generate_field(2, 6)} ms"
        for _ in range(300)
    ]
    lines += [edited(line, rng.randint(1, 5), rng) for line in lines[:100]]
    rows = list(enumerate(rng.sample(lines, len(lines))))
    result = by_id(remove_repeated_lines(corpus(spark, rows), block_size=2))
    assert {
        doc_id: row["text"] for doc_id, row in result.items()
    } == reference_line_dedup(rows, 3, 13)
    assert sum(compared) < len(rows) ** 2 / 20


def test_finds_all_duplicates_in_templated_lines_without_comparing_all_pairs(
    spark, compared
):
    rng = random.Random(0)
    lines = [
        f"This page was printed for {''.join(rng.choices(string.ascii_letters, k=30))}"
        for _ in range(240)
    ]
    lines += [edited(line, rng.randint(1, 5), rng) for line in lines[:80]]
    rows = list(enumerate(rng.sample(lines, len(lines))))
    result = by_id(remove_repeated_lines(corpus(spark, rows), block_size=4))
    assert {
        doc_id: row["text"] for doc_id, row in result.items()
    } == reference_line_dedup(rows, 3, 13)
    assert sum(compared) < len(rows) ** 2 / 20


@pytest.mark.parametrize("edits, per_edit, block_size", [(3, 13, 256), (2, 3, 3)])
def test_line_dedup_matches_brute_force(spark, edits, per_edit, block_size):
    rng = random.Random(edits)
    # These lengths fall on length-band boundaries and on the thresholds where the edit limit increases.
    base_lines = [
        generate_text(length, 40)[:length]
        for length in (3, 8, 12, 13, 16, 24, 26, 32, 39, 40, 41, 48, 63, 64, 80, 128)
    ]
    lines = [edited(rng.choice(base_lines), rng.randint(0, 6), rng) for _ in range(600)]
    rows = [(n, "\n".join(lines[4 * n : 4 * n + 4])) for n in range(150)]
    result = by_id(
        remove_repeated_lines(corpus(spark, rows), edits, per_edit, block_size)
    )
    assert {
        doc_id: row["text"] for doc_id, row in result.items()
    } == reference_line_dedup(rows, edits, per_edit)


def test_handles_edge_case_rows_without_python_udfs(spark, monkeypatch):
    monkeypatch.setattr(
        batches,
        "_prepare",
        lambda spark: pytest.fail("only Spark's own functions may run"),
    )
    long_text = generate_text("long", 60_000)
    expected = [
        (1, None, None, []),
        (2, "", "", []),
        (3, "a\n\n \na\nb\n", "a\n\n \nb\n", [3]),
        (3, "a\n\n \na\nb\n", "a\n\n \nb\n", [3]),
        (4, "b", "", [0]),
        (4, "c\na\n\n", "c\n\n", [1]),
        (5, long_text, long_text, []),
        (6, f"x{long_text}y\nend", "end", [0]),
        (None, "end\nd", "d", [0]),
    ]
    documents_df = corpus(spark, [row[:2] for row in expected]).selectExpr(
        "*", "text AS before", "1 AS removed_lines"
    )
    result = records(remove_repeated_lines(documents_df))
    actual = [
        (row["doc_id"], row["before"], row["text"], row["removed_lines"])
        for row in result
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert list(result[0]) == documents_df.columns and {
        row[name] for row in result for name in CLASHING_COLUMNS
    } == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(corpus(spark, [])).collect() == []


def test_line_dedup_matches_reference_on_sample_corpus(spark, small_sample):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in records(queries.read_table(spark, small_sample, "documents"))
    )
    result = by_id(queries.deduplicated_lines(spark, small_sample))
    assert {
        doc_id: row["text"] for doc_id, row in result.items()
    } == reference_line_dedup(rows, 3, 13)


def test_rejects_zero_characters_per_edit(spark):
    with pytest.raises(ValueError, match="cannot be compared"):
        remove_repeated_lines(corpus(spark, []), max_edits=3, per_edit=0)
