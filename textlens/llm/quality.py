"""Heuristic quality rules, defined as thresholds and compiled into a single projection of built-in functions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from textlens.functions.binding import let
from textlens.llm.columns import (
    WORD_PATTERN,
    indices,
    sanitize_text,
    with_struct_fields,
    words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    al con de del el en es la las lo los no para por que se su un una y
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """A range check that passes if ``count``, divided by ``per`` when set, is between ``low`` and ``high``.

    ``count`` and ``per`` name count columns produced by :func:`apply_quality_rules`. Bounds are inclusive,
    and a ratio with a zero denominator passes.
    """

    name: str
    count: str
    per: str | None = None
    low: float = float("-inf")
    high: float = float("inf")

    def is_broken(self, counts: Column) -> Column:
        value = (
            try_divide(counts[self.count], counts[self.per])
            if self.per
            else counts[self.count]
        )
        return coalesce(~value.between(self.low, self.high), lit(False))


# Baseline requirements for any training text: a minimum length and limited repetition.
BASE_RULES = (
    QualityRule("too_short", "n_words", low=50),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", high=0.5),
)
PROSE_RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "word_chars", per="n_words", low=3, high=12),
    QualityRule("many_symbols", "n_symbols", per="n_words", high=0.2),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", low=0.03),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    QualityRule("short_lines", "n_words", per="n_lines", low=3),
    QualityRule("shouting", "n_capitals", per="word_chars", high=0.5),
)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the counts below, ``failed_rules`` (names of violated rules) and ``kept`` (true if all rules pass).

    ``n_words``, ``word_chars``
        Number of words, split on ASCII whitespace, and their total length in code points.
    ``n_symbols``, ``n_capitals``
        Number of characters in ``#*$%&|<>``, and number of uppercase letters.
    ``n_stop_words``
        Number of words whose lowercase form is in ``stop_words``.
    ``n_lines``, ``n_dup_lines``
        Number of non-blank lines, and how many of them duplicate an earlier line.
    ``n_repeat_words``
        Number of words in any three-word window that occurs more than once, including its first occurrence.

    Rows are evaluated independently, with no shuffle or Python UDF, so duplicate rows, null ids and empty
    input need no special handling. A null text is treated as empty, with all counts 0. Long texts are
    processed in full, in O(n log n) time. Existing columns with an output column's name are overwritten;
    all others are preserved.
    """

    def evaluate_rules(counts: Column) -> Column:
        rule_names = (when(rule.is_broken(counts), rule.name) for rule in rules)
        failed_rules = array_compact(array(*rule_names).cast("array<string>"))
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )

    return with_struct_fields(
        documents,
        let(
            let(sanitize_text(), lambda text: _counts(text, stop_words)), evaluate_rules
        ),
    )


def _counts(text: Column, stop_words: Collection[str]) -> Column:
    def build_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": size(
                F.filter(tokens, lambda word: lower(word).isin(sorted(stop_words)))
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(tokens),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        words(text),
        lambda tokens: let(non_blank_lines, lambda lines: build_counts(tokens, lines)),
    )


def _count_words_in_repeated_windows(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes equal n-grams adjacent, so each is compared only with its two neighbours.
    """

    def build_ngram(start: Column) -> Column:
        phrase = concat_ws(
            " ", *(tokens[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_repeated(ngram: Column, index: Column) -> Column:
            prev_phrase, next_phrase = (
                get(sorted_ngrams, index + offset)["phrase"] for offset in (-1, 1)
            )
            return (ngram["phrase"] == prev_phrase) | (ngram["phrase"] == next_phrase)

        starts = F.filter(sorted_ngrams, is_repeated)["start"]
        positions = transform(
            starts, lambda start: sequence(start, start + (REPEAT_WINDOW - 1))
        )
        return size(array_distinct(flatten(positions)))

    return let(
        sort_array(transform(indices(size(tokens) - (REPEAT_WINDOW - 1)), build_ngram)),
        count_covered_words,
    )
