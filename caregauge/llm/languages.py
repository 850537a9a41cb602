"""Hierarchical language identification: predict the language family, then the language within it.

Each family has a one-vs-rest linear SVM. Closely related languages share most of their character n-grams, so each
pair within a family has a one-vs-one classifier that only has to learn what distinguishes the two. A text is scored by
the family classifiers and by the pairwise classifiers of one family. Each classifier is trained in its own Spark task.
"""

import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, combinations, cycle, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregauge.llm import letter_grams
from caregauge.llm.batches import Columns, apply_arrow_udf, map_partitions
from caregauge.llm.support_vectors import (
    fit_linear_svm,
    fit_platt_scale,
    predict_one_vs_one,
    predict_one_vs_rest,
)
from caregauge.llm.workspace import workspace

UNDETERMINED = "und"
# ISO 639-1 codes by language family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv ms su tl",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
}
# Minimum n-gram cosine similarity for assigning an unlisted language to the family of its nearest neighbour.
FAMILY_SIMILARITY_THRESHOLD = 0.6
# Upper bounds on the size of broadcast data.
MOST_LANGUAGES, MOST_MODEL_BYTES = 1000, 256 << 20
# Short texts are the hardest to classify, so training examples cycle through these word counts.
_EXAMPLE_WORD_COUNTS = (1, 2, 3, 4, 6, 10)
_WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]{0,29}")
_EXAMPLES_PER_BATCH = 4096


@dataclass(frozen=True)
class TrainingConfig:
    """Sample sizes and hyperparameters for training the classifiers.

    About ``documents`` labelled documents are sampled by hash, balanced across languages as far as the data allows.
    Their full texts are split into examples of a few words, of which at most ``examples`` are sampled the same way.
    Character n-grams are hashed into ``2 ** slot_bits`` features, and ``cost`` is the SVM soft-margin penalty (C).
    """

    documents: int = 8_000
    examples: int = 80_000
    slot_bits: int = 18
    cost: float = 0.5


@dataclass(frozen=True)
class Family:
    """A family of related ``languages``. ``duels`` holds the one-vs-one weights, one row per language pair."""

    name: str
    languages: tuple[str, ...]
    duels: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``gates`` holds the one-vs-rest weights, one row per family. All weights yield log-odds."""

    families: tuple[Family, ...]
    gates: np.ndarray

    def predict(self, texts: Sequence[str | None]) -> dict[str, np.ndarray]:
        """Predict ``lang_family`` and ``lang_pred`` for each text, with their joint probability as ``score``."""
        pred_families = np.full(len(texts), None)
        pred_languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            valid_indices = np.flatnonzero(
                [any(map(str.isalpha, text or "")) for text in texts]
            )
            log_odds = letter_grams.compute_margins(
                [texts[i] for i in valid_indices], self.gates
            )
            family_ids, scores[valid_indices] = predict_one_vs_rest(log_odds)
            for family_id in np.unique(family_ids):
                family, indices = (
                    self.families[family_id],
                    valid_indices[family_ids == family_id],
                )
                log_odds = letter_grams.compute_margins(
                    [texts[i] for i in indices], family.duels
                )
                language_ids, probabilities = predict_one_vs_one(
                    log_odds, len(family.languages)
                )
                pred_families[indices], pred_languages[indices] = (
                    family.name,
                    np.array(family.languages, object)[language_ids],
                )
                scores[indices] *= probabilities
        return {
            "lang_family": pred_families,
            "lang_pred": pred_languages,
            "score": scores,
        }


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def _sample_balanced(df: DataFrame, sample_size: int, hash_col: Column) -> DataFrame:
    """Sample up to about ``sample_size`` rows, balanced by ``lang``. Any prefix in ``turn`` order is also balanced."""
    counts = dict(df.groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect())
    if len(counts) > MOST_LANGUAGES:
        raise ValueError(f"the labels name more than {MOST_LANGUAGES} languages")
    count_map = F.create_map(
        *(F.lit(item) for pair in counts.items() for item in pair)
    ).cast("map<string, long>")
    sample_rank = (
        F.pmod(hash_col, F.lit(1 << 52)) / (1 << 52) * count_map[F.col("lang")]
    )
    return df.withColumn("turn", sample_rank).filter(
        F.col("turn") * len(counts) <= sample_size
    )


def _split_into_examples(documents: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def iter_examples() -> Iterator[tuple]:
        for row in (row for batch in documents for row in batch.to_pylist()):
            words = (match[0] for match in _WORD_PATTERN.finditer(row["text"]))
            for index, word_count in enumerate(cycle(_EXAMPLE_WORD_COUNTS)):
                if not (example := " ".join(islice(words, word_count))):
                    break
                yield row["lang"], example, row["source"], index

    for example_batch in batched(iter_examples(), _EXAMPLES_PER_BATCH):
        yield dict(
            zip(("lang", "text", "source", "number"), map(list, zip(*example_batch)))
        )


def _sample_examples(
    documents: DataFrame, config: TrainingConfig
) -> dict[str, list[str]]:
    labelled = documents.select(F.col("lang").cast("string"), _valid_utf8_text())
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    with workspace(documents.sparkSession) as store:
        # Deduplicate before sampling so that a heavily duplicated text doesn't dominate its language's sample.
        hashed_docs = labelled.withColumn("source", F.xxhash64("lang", "text"))
        distinct_keys = store(
            hashed_docs.select("lang", "source").distinct(), "labelled"
        )
        sampled_docs = (
            _sample_balanced(distinct_keys, config.documents, F.col("source"))
            .orderBy("turn")
            .limit(config.documents)
        )
        sampled_docs = hashed_docs.join(
            F.broadcast(sampled_docs.select("source")), "source"
        ).dropDuplicates(["source"])
        schema = "lang string, text string, source long, number int"
        examples = store(
            map_partitions(sampled_docs, _split_into_examples, schema), "examples"
        )
        sample = _sample_balanced(
            examples, config.examples, F.xxhash64("source", "number")
        )
        sample = (
            sample.orderBy("turn", "lang", "text")
            .limit(config.examples)
            .select("lang", "text")
            .toArrow()
        )
    by_language: dict[str, list[str]] = {}
    for language, text in zip(sample["lang"].to_pylist(), sample["text"].to_pylist()):
        by_language.setdefault(language, []).append(text)
    return dict(sorted(by_language.items()))


def _extract_features(texts: Sequence[str], slot_bits: int) -> letter_grams.SparseRows:
    return letter_grams.stack_rows(
        [
            letter_grams.features(batch, slot_bits)
            for batch in batched(texts, _EXAMPLES_PER_BATCH)
        ]
    )


def _build_ngram_profile(texts: Sequence[str]) -> np.ndarray:
    """Build a unit vector from a language's character n-gram frequencies."""
    features = _extract_features(texts, slot_bits=14)
    counts = np.bincount(features.columns, features.values)[:-1]
    return np.sqrt(counts / max(counts.sum(), 1e-9))


def group_languages(
    examples: Mapping[str, Sequence[str]], families: Mapping[str, str]
) -> dict[str, tuple[str, ...]]:
    """Group language labels by family. A label such as ``pt-BR`` falls back to its primary subtag."""
    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    family_by_label = {
        label: family_by_code.get(label)
        or family_by_code.get(re.split("[-_]", label.lower())[0])
        for label in examples
    }
    if unlisted := [label for label in examples if family_by_label[label] is None]:
        profiles = {
            label: _build_ngram_profile(texts) for label, texts in examples.items()
        }
        for label in unlisted:
            assigned = (
                other for other in examples if family_by_label[other] is not None
            )
            similarity, nearest = max(
                ((profiles[label] @ profiles[other], other) for other in assigned),
                default=(0, None),
            )
            family_by_label[label] = (
                family_by_label[nearest]
                if similarity >= FAMILY_SIMILARITY_THRESHOLD
                else label
            )
    family_names = sorted(set(family_by_label.values()))
    return {
        name: tuple(label for label in examples if family_by_label[label] == name)
        for name in family_names
    }


def _train_binary_classifier(
    positives: Sequence[str], negatives: Sequence[str], config: TrainingConfig
) -> np.ndarray:
    """Fit weights for the log-odds of the positive class. Every eighth example is held out for Platt scaling."""
    num_features = (1 << config.slot_bits) + 1
    if not negatives:
        return np.zeros(num_features, np.float32)
    features = _extract_features([*positives, *negatives], config.slot_bits)
    labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
    is_holdout = (
        np.append(np.arange(len(positives)), np.arange(len(negatives))) % 8 == 7
    )
    weights = fit_linear_svm(
        features, labels, np.where(is_holdout, 0, config.cost), num_features
    )
    return (
        weights * fit_platt_scale((labels * features.times(weights))[is_holdout])
    ).astype(np.float32)


def _train_classifiers(
    spark: SparkSession,
    examples: Mapping[str, list[str]],
    class_pairs: list[tuple[tuple, tuple]],
    config: TrainingConfig,
) -> np.ndarray:
    """Train a classifier for each (positive, negative) pair of language sets and return one weight row per pair."""
    num_features = (1 << config.slot_bits) + 1
    if len(class_pairs) * num_features * 4 > MOST_MODEL_BYTES:
        raise ValueError(
            f"{len(class_pairs)} machines are too large to broadcast; lower slot_bits"
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for pair_id in (
            pair_id for batch in batches for pair_id in batch["id"].to_pylist()
        ):
            class_texts = (
                [text for language in languages for text in examples[language]]
                for languages in class_pairs[pair_id]
            )
            yield {
                "id": [pair_id],
                "weights": [
                    zlib.compress(_train_binary_classifier(*class_texts, config))
                ],
            }

    tasks = spark.range(len(class_pairs), numPartitions=len(class_pairs) or 1)
    classifiers = sorted(
        map_partitions(tasks, train_partition, "id long, weights binary").collect()
    )
    return np.frombuffer(
        b"".join(zlib.decompress(row.weights) for row in classifiers), np.float32
    ).reshape(-1, num_features)


def train_language_model(
    documents: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Fit a model to a bounded sample (see ``TrainingConfig``) of the documents' ``text`` and ``lang``.

    No other column is read. Rows with no label or no letters are ignored, and duplicates count once. A model trained
    on a single language always predicts that language; with no training data, every text is undetermined.
    """
    examples = _sample_examples(documents, config)
    groups = group_languages(examples, families)
    one_vs_rest = [
        (members, tuple(other for other in examples if other not in members))
        for members in groups.values()
    ]
    one_vs_one = [
        [((positive,), (negative,)) for positive, negative in combinations(members, 2)]
        for members in groups.values()
    ]
    weights = _train_classifiers(
        documents.sparkSession, examples, sum(one_vs_one, one_vs_rest), config
    )
    family_weights, *pairwise_weights = np.split(
        weights, np.cumsum([len(one_vs_rest), *map(len, one_vs_one)])[:-1]
    )
    return LanguageModel(
        tuple(map(Family, groups, groups.values(), pairwise_weights)), family_weights
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_family``, ``lang_pred`` and its probability ``score``, predicted from each document's full ``text``.

    Null texts and texts with no letters get ``und``, a null family and a score of 0. All others get a trained
    language, with ties broken alphabetically. Identical texts get identical results and no other column is read.
    Existing columns with the output names are overwritten. Does not trigger a shuffle.
    """
    schema = "lang_family string, lang_pred string, score double"
    prediction = apply_arrow_udf(
        lambda texts: model.predict(texts.to_pylist()), schema, _valid_utf8_text()
    )
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_family", "lang_pred", "score")}
    )
