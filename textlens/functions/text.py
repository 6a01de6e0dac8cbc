"""Extract sentences, tokens and terms from space-delimited languages, and script runs from unsegmented ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collate,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long tokens.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]++(?:[-'’][\p{L}\p{Nd}]++)*+"
SENTENCE_END_PATTERN = r"\n|[.!?]\s"
LETTERS_ONLY_PATTERN = r"\A\p{L}++\z"
WHITESPACE = " \t\n\v\f\r"
MIN_TERM_LENGTH = 3

# The main ideograph block comes first because a range test is much cheaper than a script lookup.
HAN_RUN_PATTERN = r"[\x{4E00}-\x{9FA5}\p{IsHan}]++"
NON_HAN_RUN_PATTERN = r"[\p{L}\p{Nd}&&[^\p{IsHan}]]++"


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def tokens(text: Column) -> Column:
    """Extract runs of letters and digits, allowing single inner hyphens or apostrophes. Null text gives no tokens."""
    return _extract_matches(text, TOKEN_PATTERN)


def tokenize_by_sentence(text: Column) -> Column:
    """Return one token array per sentence, dropping sentences with no tokens.

    A sentence ends at a line feed, or at ``.``, ``!`` or ``?`` followed by whitespace.
    """
    sentences = split(coalesce(text, lit("")), SENTENCE_END_PATTERN)
    return F.filter(
        transform(sentences, tokens), lambda sentence_tokens: size(sentence_tokens) > 0
    )


def extract_script_runs(text: Column) -> Column:
    """Extract maximal runs of Han characters, and of other letters and digits, in order."""
    return _extract_matches(text, f"{HAN_RUN_PATTERN}|{NON_HAN_RUN_PATTERN}")


def lower_case(word: Column) -> Column:
    """Lowercase a word independently of locale. Plain ``lower`` uses the JVM's locale for non-ASCII text."""
    unicode_lower = collate(lower(collate(word, "UNICODE")), "UTF8_BINARY")
    return when(length(word) == octet_length(word), lower(word)).otherwise(
        unicode_lower
    )


def strip_possessive(token: Column) -> Column:
    """Remove one trailing ``'s`` from a token."""
    is_possessive = token.endswith("'s") | token.endswith("’s")
    return when(is_possessive, left(token, length(token) - 2)).otherwise(token)


def is_term(word: Column) -> Column:
    """Check whether a word is long enough to index and contains only letters."""
    return (length(word) >= MIN_TERM_LENGTH) & word.rlike(LETTERS_ONLY_PATTERN)
