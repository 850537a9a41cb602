"""Text comparison and parsing that match the semantics of the patient record system."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(text: Column | str) -> Column:
    """Normalize a code, name or label for comparison by lowercasing it and trimming trailing spaces."""
    return F.lower(F.rtrim(text))


def text_equals(text: Column | str, literal: str) -> Column:
    """Check equality, ignoring case and trailing spaces; null for null text."""
    return fold(text) == literal.rstrip(" ").lower()


def text_contains(text: Column | str, literal: str) -> Column:
    """Check for a case-insensitive substring match; null for null text."""
    return F.lower(text).contains(literal.lower())


def is_blank(text: Column | str) -> Column:
    """Check whether text is empty or contains only spaces; null for null text."""
    return F.trim(text) == ""


def as_number(text: Column | str) -> Column:
    """Parse an answer as an int: blank is 0, and anything other than optionally signed ASCII digits is null.

    The regex rejects input that a plain cast would accept, such as tabs and line breaks.
    Comparing with "A" first short-circuits the regex for text that starts with a letter.
    """
    trimmed = F.trim(text)
    is_integer = (trimmed < "A") & trimmed.rlike(r"\A[+-]?[0-9]+\z")
    return F.when(trimmed == "", 0).when(is_integer, trimmed.try_cast("int"))


def as_yes_no(text: Column | str) -> Column:
    """Parse a yes/no answer: Yes is 1, No is 0, and other text is parsed as a number."""
    return (
        F.when(text_equals(text, "Yes"), 1)
        .when(text_equals(text, "No"), 0)
        .otherwise(as_number(text))
    )
