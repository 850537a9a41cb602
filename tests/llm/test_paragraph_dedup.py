import random
from collections import Counter, defaultdict
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest

from caregauge.llm import queries
from caregauge.llm.minhash import compute_band_hashes, tune_bands
from caregauge.llm.paragraph_dedup import ParagraphDedupConfig, deduplicate_paragraphs
from caregauge.llm.passage_bands import BAND_ROWS, split_into_chunks
from caregauge.llm.words import TokenizedTexts
from tests.llm.corpora import (
    by_id,
    corpus,
    brute_force_components,
    generate_text,
    records,
    replace_word,
    split_words,
)

# A passage_words value longer than any exact repeat in the tests that use it, so only LSH band matching applies.
BANDS_ONLY = 10_000
# A min_words value longer than any line in the tests that use it, so only passage matching applies.
PASSAGES_ONLY = 10_000


def shingles(text: str) -> set[tuple]:
    words = split_words(text)
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def similar(one: set, other: set) -> bool:
    return 5 * len(one & other) >= 4 * len(one | other)


def reference_paragraph_dedup(
    rows: list[tuple], config: ParagraphDedupConfig
) -> dict[int, list[str]]:
    """Return the words retained in each document after deduplication. Rows must be sorted by document ID."""
    lines = {
        doc_id: [line for line in text.split("\n") if split_words(line)]
        for doc_id, text in rows
    }
    component_ids = brute_force_components(
        [shingles(line) for doc_lines in lines.values() for line in doc_lines], similar
    )
    duplicate_flags = (component_id < i for i, component_id in enumerate(component_ids))
    seen = set()
    retained_words = {}
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        line_spans = pairwise(
            accumulate((len(split_words(line)) for line in lines[doc_id]), initial=0)
        )
        for is_duplicate, run in groupby(
            zip(line_spans, duplicate_flags), lambda line: line[1]
        ):
            positions = [position for span, _ in run for position in range(*span)]
            removed_positions.update(
                positions if is_duplicate and len(positions) >= config.min_words else ()
            )
        for start in range(len(words) - config.passage_words + 1):
            window_hash = hash(tuple(words[start : start + config.passage_words]))
            removed_positions.update(
                range(start, start + config.passage_words)
                if window_hash in seen
                else ()
            )
            seen.add(window_hash)
        retained_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return retained_words


def test_tune_bands_picks_most_selective_bands_meeting_recall_target():
    assert tune_bands(0.8, 0.995, 80) == (14, 5)
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(0.2, 0.999, 4)


def test_each_window_belongs_to_one_chunk_with_matching_band_hash():
    tokenized = TokenizedTexts(
        pa.array(
            [
                generate_text(0, 400),
                None,
                generate_text(1, 49),
                "a b " * 40,
                generate_text(2, 50),
            ]
        )
    )
    shingle_hashes = tokenized.hashes(5)
    chunks = split_into_chunks(tokenized, 50, 5)
    window_starts = []
    for start, length, band_hash in zip(
        chunks["start"], chunks["words"], chunks["band"].view(np.int64)
    ):
        for window_start in range(start, start + length - 49):
            assert (
                compute_band_hashes(
                    shingle_hashes[window_start : window_start + 46],
                    np.array([0, 46]),
                    1,
                    BAND_ROWS,
                ).item()
                == band_hash
            )
            window_starts.append(window_start)
    assert window_starts == tokenized.windows(50).tolist()


def test_detects_pairs_at_jaccard_threshold_but_not_below(spark):
    # Replacing one word gives a shingle Jaccard similarity of 40/50 for 49 words and 39/49 for 48 words.
    originals = [generate_text(n, 49 if n < 400 else 48) for n in range(500)]
    rows = [
        *enumerate(originals),
        *enumerate((replace_word(text, 20) for text in originals), start=1000),
    ]
    result = by_id(
        deduplicate_paragraphs(
            corpus(spark, rows), ParagraphDedupConfig(passage_words=BANDS_ONLY)
        )
    )
    duplicate_ids = {doc_id for doc_id, row in result.items() if row["removed_words"]}
    assert duplicate_ids <= set(range(1000, 1400)) and len(duplicate_ids) >= 392


def test_keeps_first_paragraph_of_each_brute_force_component(spark):
    rng = random.Random(1)
    paragraphs = [generate_text(n, 90) for n in range(4)]
    for n in range(200):
        text = rng.choice(paragraphs)
        for _ in range(rng.choice([0, 1, 1, 3])):
            text = replace_word(text, rng.randrange(90), f"x{n}")
        paragraphs.append(text)
    rng.shuffle(paragraphs)
    rows = [(n, "\n".join(paragraphs[3 * n : 3 * n + 3])) for n in range(68)]
    config = ParagraphDedupConfig(
        passage_words=BANDS_ONLY, recall=0.99999, block_size=6
    )
    result = by_id(deduplicate_paragraphs(corpus(spark, rows), config))
    first_indices = sorted(
        set(brute_force_components([*map(shingles, paragraphs)], similar))
    )
    assert [line for n in range(68) for line in result[n]["text"].splitlines()] == [
        paragraphs[n] for n in first_indices
    ]


@pytest.mark.parametrize("min_words", [1, 25])
def test_compares_paragraphs_of_every_length(spark, min_words):
    rng = random.Random(min_words)
    base_lines = [generate_text(n, 1 + n % 14) for n in range(40)]
    lines = [
        (
            rng.choice(base_lines) + rng.choice(["", "", " more"])
            if n % 7
            else generate_text((n, 0), 3)
        )
        for n in range(240)
    ]
    rows = [(n, "\n".join(lines[6 * n : 6 * n + 6])) for n in range(40)]
    config = ParagraphDedupConfig(
        min_words=min_words, passage_words=BANDS_ONLY, recall=0.99999
    )
    result = by_id(deduplicate_paragraphs(corpus(spark, rows), config))
    assert {
        n: split_words(row["text"]) for n, row in result.items()
    } == reference_paragraph_dedup(rows, config)
    assert sum(row["removed_words"] for row in result.values()) > 100


def test_paragraph_dedup_matches_reference_on_sample_corpus(spark, small_sample):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in records(queries.read_table(spark, small_sample, "documents"))
    )
    result = by_id(queries.deduplicated_paragraphs(spark, small_sample))
    assert {
        n: split_words(row["text"]) for n, row in result.items()
    } == reference_paragraph_dedup(rows, ParagraphDedupConfig())


def test_removes_duplicate_passage_embedded_in_another_paragraph(spark):
    passages = [generate_text(("passage", n), 50) for n in range(100)]
    rows = [
        (
            n,
            f"{generate_text((n, 0), 60)} {passages[n % 100]} {generate_text((n, 1), 60)}",
        )
        for n in range(200)
    ]
    result = by_id(deduplicate_paragraphs(corpus(spark, rows)))
    for n in range(100):
        assert result[n + 100]["removed_spans"] == [{"start": 60, "end": 110}]
        assert (result[n]["text"], result[n]["repeated_words"]) == (rows[n][1], 50)


def test_keeps_duplicate_one_word_below_min_passage_length(spark):
    rows = [
        (
            n,
            f"{generate_text((n, 0), 60)} a{n} {generate_text(n % 50, 49)} z{n} {generate_text((n, 1), 60)}",
        )
        for n in range(100)
    ]
    result = by_id(deduplicate_paragraphs(corpus(spark, rows)))
    assert [(n, result[n]["text"]) for n in range(100)] == rows
    assert not any(row["repeated_words"] for row in result.values())


@pytest.mark.parametrize("passage_words", [7, 12])
def test_passage_dedup_matches_brute_force(spark, passage_words):
    # A vocabulary of two or three words makes overlapping, periodic and nested repeats common.
    rng = random.Random(passage_words)
    texts = [
        rng.choices("ab" if n % 2 else "abc", k=rng.randrange(70)) for n in range(80)
    ]
    texts += [["c"] * 40, texts[3], ["d", "e"] * 20]
    occurrences_by_window = defaultdict(list)
    for n, words in enumerate(texts):
        for start in range(len(words) - passage_words + 1):
            occurrences_by_window[tuple(words[start : start + passage_words])].append(
                (n, start)
            )

    def get_repeated_positions(skip: int) -> set[tuple[int, int]]:
        repeats = (
            occurrence
            for group in occurrences_by_window.values()
            if len(group) > 1
            for occurrence in group[skip:]
        )
        return {
            (n, position)
            for n, start in repeats
            for position in range(start, start + passage_words)
        }

    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    config = ParagraphDedupConfig(min_words=PASSAGES_ONLY, passage_words=passage_words)
    result = by_id(deduplicate_paragraphs(corpus(spark, rows + rows[:10]), config))
    spans = [(n, span) for n, row in result.items() for span in row["removed_spans"]]
    assert {
        (n, position)
        for n, span in spans
        for position in range(span["start"], span["end"])
    } == get_repeated_positions(skip=1)
    assert Counter({n: row["repeated_words"] for n, row in result.items()}) == Counter(
        n for n, _ in get_repeated_positions(skip=0)
    )


def test_handles_edge_case_rows(spark):
    paragraph = generate_text("paragraph", 25)
    long_text = generate_text("long", 100_000)
    expected = [
        (1, None, None),
        (2, "", ""),
        (3, f"{paragraph}\nshort line\n{paragraph}", f"{paragraph}\nshort line"),
        (3, f"{paragraph}\nshort line\n{paragraph}", f"{paragraph}\nshort line"),
        (4, "short line", "short line"),
        (4, long_text, long_text),
        (5, replace_word(long_text, 50_000), ""),
        (None, f"one\n\n{paragraph.replace(' ', '  ')}\ntwo", "one\n\ntwo"),
    ]
    documents_df = corpus(spark, [row[:2] for row in expected]).selectExpr(
        "*", "text AS before"
    )
    actual = [
        (row["doc_id"], row["before"], row["text"])
        for row in records(deduplicate_paragraphs(documents_df))
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_paragraphs(corpus(spark, [])).collect() == []
