import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from caregauge.llm import quality, queries
from caregauge.llm.decision_lists import Condition, DecisionList, learn_decision_list
from tests.llm.corpora import by_id, corpus, generate_text, records, table, split_words

SYMBOL_RULE = DecisionList(((Condition("symbols_per_word", ">", 0.5),),))


def reference_quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def reported(row: dict) -> tuple:
    return tuple(row[name] for name in (*quality.REPORTED_COUNTS, "base_failed"))


def test_recovers_known_conjunctions_from_noisy_labels(spark):
    rng = np.random.default_rng(1)
    features = {name: rng.random(8000) for name in ("a", "b", "c", "noise")}
    true_labels = (features["a"] > 0.7) & (features["b"] <= 0.4) | (
        features["c"] > 0.95
    )
    noisy_labels = true_labels ^ (rng.random(8000) < 0.03)
    rules = learn_decision_list(
        {name: values[:6000] for name, values in features.items()}, noisy_labels[:6000]
    )
    assert [{condition.feature for condition in rule} for rule in rules.rules] == [
        {"a", "b"},
        {"c"},
    ]
    assert DecisionList.from_json(rules.to_json()) == rules

    held_out = table(
        spark,
        "a double, b double, c double, noise double",
        [*zip(*features.values())][6000:],
    )
    predictions = held_out.select(
        rules.first_match({name: F.col(name) for name in features})
        .isNotNull()
        .alias("bad")
    )
    assert (
        np.mean([row["bad"] for row in records(predictions)] == true_labels[6000:])
        > 0.99
    )


def test_learns_no_rules_from_random_or_single_class_labels():
    rng = np.random.default_rng(2)
    for labels in (rng.random(3000) < 0.15, np.ones(3000, bool), np.zeros(3000, bool)):
        assert (
            learn_decision_list(
                {"noise": rng.random(3000), "constant": np.ones(3000)}, labels
            ).rules
            == ()
        )


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        (
            (Condition("x", ">", 5.0), Condition("x", "<=", 7.0)),
            (Condition("x", ">", 2.0),),
        )
    )
    matches = table(spark, "x double", [(2.0,), (7.0,), (8.0,)]).select(
        rules.first_match({"x": F.col("x")})
    )
    assert [row[0] for row in matches.collect()] == [
        None,
        "x > 5.0 AND x <= 7.0",
        "x > 2.0",
    ]


def test_quality_counts_and_filtering_on_edge_cases(spark):
    five_gram = "a b c d e "
    texts = [
        None,
        "",
        " \n\n \n",
        generate_text(1, 9),
        generate_text(2, 10),
        five_gram + generate_text(3, 40) + " " + five_gram,
        five_gram + generate_text(3, 39) + " " + five_gram,
    ]
    texts += [
        "x\nx\nx \n\r\n\r\nx\r\n😀 é",
        "a " * 6,
        generate_text(4, 20).replace(" ", "#<| "),
        generate_text(5, 200_000),
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[4])]
    documents = corpus(spark, rows).selectExpr("*", "'old' AS kept")
    evaluated = records(quality.evaluate_quality(documents, SYMBOL_RULE))
    assert [reported(row) for row in evaluated] == [
        reference_quality_counts(row["text"]) for row in evaluated
    ]
    expected_ids = Counter([4, 4, 5, 10, None])
    assert Counter(row["doc_id"] for row in evaluated if row["kept"]) == expected_ids
    filtered = records(quality.drop_low_quality(documents, SYMBOL_RULE))
    assert (
        Counter(row["doc_id"] for row in filtered if row["kept"] == "old")
        == expected_ids
    )


def test_unusable_labels_and_empty_input_produce_no_rules(spark):
    labels = table(
        spark,
        "doc_id long, quality int",
        [(1, None), (None, 0), (2, 0), (2, 1), (99, 0)],
    )
    assert (
        quality.learn_quality_rules(
            corpus(spark, [(1, generate_text(1, 20)), (2, None), (2, None)]), labels
        ).rules
        == ()
    )
    assert quality.learn_quality_rules(corpus(spark, []), labels.limit(0)).rules == ()
    assert quality.evaluate_quality(corpus(spark, []), DecisionList()).collect() == []


def test_rules_from_bounded_sample_generalize_to_held_out_documents(
    spark, large_sample
):
    documents, labels = (
        queries.read_table(spark, large_sample, name)
        for name in ("documents", "labels")
    )
    rules = quality.learn_quality_rules(
        documents, labels.filter("doc_id % 2 = 0"), most_examples=600
    )
    evaluated = records(
        quality.evaluate_quality(
            documents.join(labels.filter("doc_id % 2 = 1"), "doc_id"), rules
        ).drop("text")
    )
    confusion = Counter(
        (row["quality"], row["kept"]) for row in evaluated if not row["base_failed"]
    )
    assert (
        confusion[1, False] < 0.005 * confusion[1, True]
        and confusion[0, True] < 0.05 * confusion[0, False]
    )


def test_sample_corpus_counts_match_reference(spark, sample):
    results = by_id(queries.quality_verdicts(spark, sample))
    expected = {
        row["doc_id"]: reference_quality_counts(row["text"])
        for row in records(queries.read_table(spark, sample, "documents"))
    }
    assert {doc_id: reported(row) for doc_id, row in results.items()} == expected
    assert not any(row["kept"] and row["base_failed"] for row in results.values())
