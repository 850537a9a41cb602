"""Text quality counts and ratios for any whitespace-delimited language."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from caregauge.llm.batches import Columns, flatten_bytes, apply_arrow_udf, segment_sums
from caregauge.llm.words import TokenizedTexts, chained

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
SHORT_WORD_LENGTH = 3
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_digits",
    "n_short_words",
    "n_capital_words",
    "n_sentences",
    "n_different_words",
    "n_commonest_word",
)
# Ratios available to quality rules, as (numerator, denominator) counts. Each is 0 for a text with no words.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "capital_word_share": ("n_capital_words", "n_words"),
    "sentences_per_word": ("n_sentences", "n_words"),
    "different_word_share": ("n_different_words", "n_words"),
    "commonest_word_share": ("n_commonest_word", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def _line_counts(texts: pa.Array) -> Columns:
    docs = [
        [line for line in (text or b"").split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return {
        "n_lines": [len(lines) for lines in docs],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in docs],
    }


def _spelling_counts(words: TokenizedTexts) -> Columns:
    """Compute word-level features once per vocabulary entry, then sum them per text."""
    data, offsets = flatten_bytes(words.vocabulary)
    word_lengths = segment_sums(data >> 6 != 2, offsets)
    word_features = {
        "word_chars": word_lengths,
        "n_symbols": segment_sums(np.isin(data, list(SYMBOLS)), offsets),
        "n_digits": segment_sums((data >= ord("0")) & (data <= ord("9")), offsets),
        "n_short_words": word_lengths <= SHORT_WORD_LENGTH,
        "n_capital_words": pc.utf8_is_upper(
            words.vocabulary.view(pa.large_string())
        ).to_numpy(zero_copy_only=False),
        "n_sentences": np.isin(data[offsets[1:] - 1], list(b".!?")),
    }
    return {
        name: segment_sums(values[words.ids], words.offsets)
        for name, values in word_features.items()
    }


def _repetition_counts(words: TokenizedTexts) -> Columns:
    ngram_starts = words.windows(REPEAT_WINDOW)
    num_texts = len(words.counts)
    ngram_keys = chained(
        words.hashes(REPEAT_WINDOW)[ngram_starts],
        words.text_of[ngram_starts].view(np.uint64),
    )
    repeat_starts = ngram_starts[pd.Index(ngram_keys).duplicated(keep=False)]
    text_word_keys, frequencies = np.unique(
        words.text_of << 32 | words.ids, return_counts=True
    )
    max_frequencies = np.zeros(num_texts, np.int64)
    np.maximum.at(max_frequencies, text_word_keys >> 32, frequencies)
    return {
        "n_repeat_words": segment_sums(
            words.covered(repeat_starts, repeat_starts + REPEAT_WINDOW), words.offsets
        ),
        "n_different_words": np.bincount(text_word_keys >> 32, minlength=num_texts),
        "n_commonest_word": max_frequencies,
    }


def _counts(texts: pa.Array) -> Columns:
    words = TokenizedTexts(texts)
    return (
        {"n_words": words.counts}
        | _line_counts(texts)
        | _spelling_counts(words)
        | _repetition_counts(words)
    )


def text_counts(text: Column) -> Column:
    """Return a struct column with the ``COUNTS`` for each text. All counts are 0 for null or blank text.

    ``word_chars`` counts code points. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a 5-gram that repeats within the text, including its first occurrence.
    """
    return apply_arrow_udf(
        _counts, ", ".join(f"{name} long" for name in COUNTS), text.cast("string")
    )


def compute_ratios(counts: Column) -> dict[str, Column]:
    return {
        name: counts[numer] / F.greatest(counts[denom], F.lit(1))
        for name, (numer, denom) in RATIOS.items()
    }
