"""Tests for language identification, using synthetic languages generated from syllables."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from caregauge.llm import letter_grams
from caregauge.llm.languages import (
    FAMILIES,
    TrainingConfig,
    group_languages,
    identify_languages,
    train_language_model,
)
from caregauge.llm.queries import document_languages
from caregauge.llm.support_vectors import fit_linear_svm, predict_one_vs_one
from tests.llm.corpora import CLASHING_COLUMNS, by_id, corpus, records, table
from tests.support import physical_plan

SOUTHERN = "la ra mi co ta de na so"
NORTHERN = "sk ur th en ig ho bl ok"
SYLLABLES = {
    "es": f"{SOUTHERN} ción ñe",
    "pt": f"{SOUTHERN} ção lh",
    "it": f"{SOUTHERN} zio gli",
    "da": f"{NORTHERN} øj æg",
    "sv": f"{NORTHERN} öj äg",
    "xx": "да не ко ли ст ва",
}
SCHEMA = "doc_id long, text string, lang string"


def generate_language_text(language: str, num_words: int, seed: int) -> str:
    rng = random.Random(f"{language}{seed}")
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_language_text(language, 60, seed), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    rows += [(1, generate_language_text("es", 60, 0), "es")] * 300 + [
        (2, None, "es"),
        (3, "1 2 3", "zz"),
        (None, "unlabelled", None),
    ]
    return train_language_model(
        table(spark, SCHEMA, rows).repartition(3), TrainingConfig(slot_bits=14)
    )


def test_trains_one_svm_per_language_pair_within_family(model):
    actual = {
        family.name: (family.languages, len(family.duels)) for family in model.families
    }
    assert actual == {
        "germanic": (("da", "sv"), 1),
        "romance": (("es", "it", "pt"), 3),
        "xx": (("xx",), 0),
    }


def test_distinguishes_closely_related_languages_on_unseen_texts(model):
    labels = [language for language in SYLLABLES for _ in range(100)]
    predictions = model.predict(
        [
            generate_language_text(language, 15, 1000 + seed)
            for seed, language in enumerate(labels)
        ]
    )
    assert np.mean(predictions["lang_pred"] == labels) >= 0.98
    assert 0.9 < predictions["score"].mean() and predictions["score"].max() <= 1


def test_shared_words_identify_family_but_lower_language_confidence(model):
    predictions = model.predict(["lara", "LARAÇÃO ÇÃOLH"])
    assert (
        predictions["lang_family"].tolist() == ["romance", "romance"]
        and predictions["lang_pred"][1] == "pt"
    )
    assert predictions["score"][0] < 0.85 < predictions["score"][1]


def test_long_text_is_not_truncated(model):
    text = f"{generate_language_text('da', 15_000, 1)} {generate_language_text('it', 60_000, 2)}"
    assert len(text) > 5 * letter_grams.CHUNK_CHARACTERS
    assert model.predict([text, "1 " * 100_000 + "øjæg"])["lang_pred"].tolist() == [
        "it",
        "da",
    ]


def test_handles_edge_case_rows(spark, model):
    swedish = generate_language_text("sv", 30, 77)
    rows = [
        (1, None),
        (2, ""),
        (3, " 12 ?! \n²_"),
        (4, swedish),
        (4, swedish),
        (None, swedish),
        (5, "漢字"),
    ]
    result_df = identify_languages(
        corpus(spark, rows).selectExpr("*", "'mine' AS score"), model
    )
    assert physical_plan(result_df).count(") ArrowEvalPython") == 1
    actual = by_id(result_df)
    assert [
        (actual[doc_id]["lang_pred"], actual[doc_id]["score"]) for doc_id in (1, 2, 3)
    ] == [("und", 0)] * 3
    assert (
        actual[4]["lang_pred"] == "sv" and actual[None]["score"] == actual[4]["score"]
    )
    assert actual[5]["lang_pred"] in SYLLABLES and all(
        actual[5][name] == "mine" for name in CLASHING_COLUMNS
    )
    assert records(identify_languages(corpus(spark, []), model)) == []


@pytest.mark.parametrize(
    "rows, verdict", [([], ("und", 0)), ([(1, "hej", "sv")], ("sv", 1))]
)
def test_trains_on_zero_or_one_language(spark, rows, verdict):
    predictions = train_language_model(table(spark, SCHEMA, rows)).predict(["word"])
    assert (predictions["lang_pred"][0], predictions["score"][0]) == verdict


def test_small_training_sample_includes_rare_language(spark):
    rows = [
        (seed, generate_language_text("es", 30, seed), "es") for seed in range(600)
    ] + [(0, generate_language_text("da", 30, 0), "da")]
    model = train_language_model(
        table(spark, SCHEMA, rows),
        TrainingConfig(documents=40, examples=100, slot_bits=12),
    )
    assert model.predict(
        [generate_language_text("da", 30, 1), generate_language_text("es", 30, 999)]
    )["lang_pred"].tolist() == ["da", "es"]


def test_groups_unlisted_languages_by_character_similarity():
    labels = {"a": "es", "b": "da", "c": "pt", "d": "sv", "RU-old": "xx"}
    examples = {
        label: [generate_language_text(language, 5, seed) for seed in range(300)]
        for label, language in labels.items()
    }
    assert group_languages(examples, FAMILIES) == {
        "a": ("a", "c"),
        "b": ("b", "d"),
        "slavic": ("RU-old",),
    }


def test_margins_equal_feature_dot_products_regardless_of_batching():
    texts = ["Ab, cdefgh ab", "é", "x y", "é"]
    weights = np.random.default_rng(0).normal(size=(2, 1025))
    weights[:, 0] = 0
    batch_margins = letter_grams.compute_margins(texts, weights)
    assert batch_margins[:, 0] == pytest.approx(
        letter_grams.features(texts, 10).times(weights[0]), abs=1e-5
    )
    assert batch_margins == pytest.approx(
        np.vstack([letter_grams.compute_margins([text], weights) for text in texts])
    )
    assert batch_margins[1] == pytest.approx(batch_margins[3])
    # Expected features: "a", "b", " a", "ab", "b ", " ab", "ab ", " ab " and the bias term.
    assert len(letter_grams.features(["ab"], 20).columns) == 9


def test_svm_finds_maximum_margin():
    points = np.array([[2.0, 0.0], [5.0, 3.0], [0.0, 2.0], [1.0, 6.0]])
    features = letter_grams.SparseRows(
        np.tile([0, 1], 4), points.ravel(), np.arange(0, 9, 2)
    )
    weights = fit_linear_svm(
        features, np.array([1.0, 1.0, -1.0, -1.0]), np.full(4, 100.0), 2
    )
    assert weights == pytest.approx([0.5, -0.5], abs=0.06)


def test_one_vs_one_selects_most_votes_and_breaks_ties_by_probability():
    predictions, probabilities = predict_one_vs_one(
        np.array([[-3.0, 0.5, 3.0], [1.0, -4.0, 1.0], [0.0, 0.0, 0.0]]), 3
    )
    assert predictions.tolist() == [1, 2, 0] and probabilities[2] == pytest.approx(
        1 / 3
    )


def test_classifies_held_out_sample_documents_without_label_leakage(
    spark, sample, tmp_path
):
    documents = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    held_out = {
        row["doc_id"]: row
        for row in documents
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    rows = [
        (
            row["doc_id"],
            row["text"],
            "hidden" if row["doc_id"] in held_out else row["lang"],
        )
        for row in documents
    ]
    table(spark, SCHEMA, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = by_id(document_languages(spark, str(tmp_path)))
    assert (
        len(actual) == len(documents)
        and {doc_id for doc_id, row in actual.items() if row["held_out"]}
        == held_out.keys()
    )
    assert "hidden" not in {row["lang_pred"] for row in actual.values()}
    rows_with_letters = [
        row for row in held_out.values() if any(map(str.isalpha, row["text"]))
    ]
    assert (
        np.mean(
            [
                actual[row["doc_id"]]["lang_pred"] == row["lang"]
                for row in rows_with_letters
            ]
        )
        >= 0.97
    )
