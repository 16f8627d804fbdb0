"""Column expressions for free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    translate,
)

# The marketplace's placeholder for a missing value.
PLACEHOLDER = "-"


def normalize_digits(text: Column | str) -> Column:
    """Convert full-width digits to ASCII."""
    return translate(text, "０１２３４５６７８９", "0123456789")


def tokens(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of Unicode letters or digits, preserving order."""
    # Tokenize first: some uppercase letters lowercase to a letter plus a combining mark.
    words = array_join(regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0), " ")
    return array_remove(split(lower(words), " "), "")


def contains_pattern(text: Column) -> Column:
    """Convert a buyer's filter text to a lowercase LIKE pattern for substring matching.

    ``%`` and ``_`` remain wildcards and a backslash escapes the next character. Spark only allows
    escaping those three, so other backslashes are dropped. Null or empty text returns null.
    """
    pattern = concat(lit("%"), lower(nullif(text, lit(""))), lit("%"))
    return regexp_replace(pattern, r"(?s)(\\[%_\\])|\\(.)", "$1$2")
