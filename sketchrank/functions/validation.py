"""The four cleaning rules for drawing records.

A record is clean when its word, country code, key and recognized flag all pass.
Patterns are anchored with ``\\A`` and ``\\z`` so that they match the whole value:
``$`` would also accept a value that ends in a newline. Matching is ASCII-only and a
null value fails every rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value patterns of the cleaning rules: word, country code, drawing key.
WORD_PATTERN = r"\A[ A-Za-z]+\z"
COUNTRYCODE_PATTERN = r"\A[A-Z]{2}\z"
KEY_ID_PATTERN = r"\A[0-9]{16}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _matches(c: str | Column, pattern: str) -> Column:
    # rlike is null for a null input; coalesce turns that into a failure.
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def valid_word(c: str | Column = "word") -> Column:
    """One or more ASCII letters or spaces; case and spaces are kept as given."""
    return _matches(c, WORD_PATTERN)


def valid_countrycode(c: str | Column = "countrycode") -> Column:
    """Exactly two upper-case ASCII letters; no check against a list of countries."""
    return _matches(c, COUNTRYCODE_PATTERN)


def valid_key_id(c: str | Column = "key_id") -> Column:
    """Exactly sixteen ASCII digits."""
    return _matches(c, KEY_ID_PATTERN)


def recognized_from_text(c: str | Column = "recognized") -> Column:
    """The text ``true`` or ``false`` in any letter case as a boolean, else null."""
    low = F.lower(_col(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def valid_recognized(c: str | Column = "recognized") -> Column:
    """The recognized text reads as a boolean."""
    return recognized_from_text(c).isNotNull()


# Rule name -> predicate, in the order rules are reported.
RULES = {
    "word": valid_word,
    "countrycode": valid_countrycode,
    "key_id": valid_key_id,
    "recognized": valid_recognized,
}


def is_clean() -> Column:
    """All four rules hold (recognized given as text)."""
    return valid_word() & valid_countrycode() & valid_key_id() & valid_recognized()
