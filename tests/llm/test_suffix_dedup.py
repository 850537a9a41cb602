import random
from collections import Counter

import pytest

from caregauge.llm import queries, suffix_dedup
from caregauge.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpora import by_id, corpus, generate_text, records, split_words


def reference_suffix_dedup(rows: list[tuple], width: int) -> dict:
    """Return each document's remaining words and repeated and removed word counts. ``rows`` must be sorted by ID."""
    words_by_id = {doc_id: split_words(text) for doc_id, text in rows}
    ngrams = {
        doc_id: [hash(tuple(doc[n : n + width])) for n in range(len(doc) - width + 1)]
        for doc_id, doc in words_by_id.items()
    }
    ngram_counts = Counter(ngram for doc in ngrams.values() for ngram in doc)
    seen = set()
    result = {}
    for doc_id, words in words_by_id.items():
        repeated, removed = set(), set()
        for start, ngram in enumerate(ngrams[doc_id]):
            repeated.update(
                range(start, start + width) if ngram_counts[ngram] > 1 else ()
            )
            removed.update(range(start, start + width) if ngram in seen else ())
            seen.add(ngram)
        result[doc_id] = (
            [word for index, word in enumerate(words) if index not in removed],
            len(repeated),
            len(removed),
        )
    return result


def outcome(result) -> dict:
    return {
        doc_id: (split_words(row["text"]), row["repeated_words"], row["removed_words"])
        for doc_id, row in by_id(result).items()
    }


@pytest.mark.parametrize(
    "width, per_slice", [(1, 10_000), (11, 10_000), (12, 40), (13, 1)]
)
def test_handles_partial_matches_in_two_word_vocabulary(spark, width, per_slice):
    rng = random.Random(width)
    rows = [
        (n, " ".join(rng.choices(["a", "bé"], k=rng.randint(0, 60)))) for n in range(60)
    ]
    assert outcome(
        remove_repeated_passages(corpus(spark, rows), width, per_slice)
    ) == reference_suffix_dedup(rows, width)


def test_handles_edge_cases_and_whitespace_around_removed_spans(spark):
    passage = generate_text("passage", 50)
    short_passage = generate_text("shorter", 49)
    long_text = generate_text("long", 100_000)
    expected = [
        (1, f"first {passage} {short_passage}", None, []),
        (1, f"first {passage} {short_passage}", None, []),
        (2, f"one  {passage}\ntwo", "one\ntwo", [(1, 51)]),
        (2, f" {passage.replace(' ', '\t')} three ", "three ", [(0, 50)]),
        (3, f"four {short_passage} five", None, []),
        (4, None, None, []),
        (5, "", None, []),
        (6, long_text, None, []),
        (7, long_text, "", [(0, 100_000)]),
        (None, f"six {passage}\n", "six", [(1, 51)]),
    ]
    documents = corpus(spark, [row[:2] for row in expected]).selectExpr(
        "*", "text AS before", "'old' AS removed_words"
    )
    result = records(remove_repeated_passages(documents))
    actual = [
        (
            r["doc_id"],
            r["before"],
            r["text"],
            [tuple(span.values()) for span in r["removed_spans"]],
        )
        for r in result
    ]
    expected = [
        (doc_id, before, before if after is None else after, spans)
        for doc_id, before, after, spans in expected
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert list(result[0]) == [*documents.columns, "repeated_words", "removed_spans"]


def test_sorts_frequent_passage_in_bounded_slices_and_keeps_near_matches(
    spark, monkeypatch
):
    passage = generate_text("passage", 60)
    phrase = generate_text("phrase", 49)
    max_slice_sizes = []
    original_map_partitions = suffix_dedup.map_partitions

    def spy_map_partitions(suffixes, *args):
        max_slice_sizes.append(
            suffixes.groupBy("slice").count().agg({"count": "max"}).first()[0]
        )
        return original_map_partitions(suffixes, *args)

    monkeypatch.setattr(suffix_dedup, "map_partitions", spy_map_partitions)
    rows = [
        (n, f"{generate_text(n % 7, 9)} {passage} {generate_text(n, 9)}")
        for n in range(150)
    ]
    # The hashes of these two final words collide in their upper 32 bits.
    rows += [(200, f"{phrase} w36803"), (201, f"{phrase} w84708")]
    actual = outcome(remove_repeated_passages(corpus(spark, rows), per_slice=20))
    assert actual == reference_suffix_dedup(rows, 50) and actual[201][1:] == (0, 0)
    assert len(max_slice_sizes) > 1 and max(max_slice_sizes) < 40


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_passages(corpus(spark, [])).collect() == []


def test_sample_corpus_deduplication_matches_reference(spark, sample):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in records(queries.read_table(spark, sample, "documents"))
    )
    assert outcome(
        queries.deduplicated_passages(spark, sample)
    ) == reference_suffix_dedup(rows, 50)
