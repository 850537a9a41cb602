"""Free-text tokenization."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_ascii_words(text: str, min_length: int) -> Column:
    """Extract all sequences of at least ``min_length`` ASCII letters, preserving case."""
    return F.regexp_extract_all(text, F.lit(f"[A-Za-z]{{{min_length},}}"), 0)


def extract_unicode_words(text: str) -> Column:
    """Extract all words of two or more Unicode letters, preserving case."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]{2,}"), 0)


def extract_content_words(text: str) -> Column:
    """Extract distinct, lowercased words of two or more Unicode letters, excluding English stop words."""
    tokens = extract_unicode_words(text)
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    return F.array_distinct(
        F.filter(
            F.transform(tokens, F.lower),
            lambda word: ~F.array_contains(stop_words, word),
        )
    )
