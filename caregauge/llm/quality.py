"""Filter documents by quality using two fixed base rules and a decision list learned from labelled examples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregauge.llm.decision_lists import DecisionList, learn_decision_list
from caregauge.llm.text_statistics import RATIOS, compute_ratios, text_counts

MAX_EXAMPLES = 20_000
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def _fails_base_rules(counts: Column) -> Column:
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, most_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn a decision list that predicts a ``quality`` label of 0 from text statistics.

    Samples at most ``most_examples`` labelled documents by id hash, which bounds the broadcast size and training
    memory. Labels with nulls or no matching document are ignored, and conflicting labels resolve to the lowest.
    Documents that fail the base rules are excluded from training. Without labels, no rules are learned.
    """
    labels = labels.select("doc_id", "quality").dropna()
    sampled_labels = labels.filter(
        f"pmod(xxhash64(doc_id), {max(labels.count() // most_examples, 1)}) = 0"
    )
    sampled_labels = sampled_labels.groupBy("doc_id").agg(
        F.expr("min(quality) = 0 AS bad")
    )
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id")).limit(most_examples)
    counts = text_counts(F.col("text"))
    examples = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    ratios = (ratio.alias(name) for name, ratio in compute_ratios(counts).items())
    examples = examples.select(
        "doc_id",
        F.struct("bad", _fails_base_rules(counts).alias("failed"), *ratios).alias(
            "example"
        ),
    )
    examples = (
        examples.groupBy("doc_id")
        .agg(F.min("example").alias("example"))
        .select("doc_id", "example.*")
    )
    table = examples.filter("NOT failed").toArrow().sort_by("doc_id")
    return learn_decision_list(
        {name: table[name].to_numpy() for name in RATIOS}, table["bad"].to_numpy()
    )


def _quality_columns(rules: DecisionList) -> dict[str, Column]:
    counts = text_counts(F.col("text"))
    rejected_by = F.when(_fails_base_rules(counts), "base rules").otherwise(
        rules.first_match(compute_ratios(counts))
    )
    results = {
        "base_failed": _fails_base_rules(counts),
        "kept": rejected_by.isNull(),
        "rejected_by": rejected_by,
    }
    return {name: counts[name] for name in REPORTED_COUNTS} | results


def evaluate_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the ``REPORTED_COUNTS`` columns, ``base_failed``, ``kept`` and ``rejected_by`` (the rejecting rule).

    The base rules reject text with fewer than ten words, including null or empty text, or with over 20% of its
    words in repeated windows. Rows are evaluated independently. Existing columns with these names are overwritten.
    """
    return documents.withColumns(_quality_columns(rules))


def drop_low_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, without adding columns."""
    return documents.filter(_quality_columns(rules)["kept"])
