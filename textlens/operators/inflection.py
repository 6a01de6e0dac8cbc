"""Lemmatize out-of-vocabulary words using suffix rules learned from a lexicon.

Each word-lemma pair defines an edit: strip a number of trailing characters and append a replacement. Edits are
counted for each suffix of the word, and the most frequent edit becomes that suffix's rule. Prediction uses the
longest suffix that has a rule, backing off to shorter suffixes and finally leaving the word unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    left,
    lit,
    max_by,
    min_by,
    right,
    sequence,
    struct,
    substr,
    transform,
    when,
)

from textlens.functions import sampling
from textlens.functions.text import (
    LETTERS_ONLY_PATTERN,
    is_term,
    lower_case,
    tokens,
    strip_possessive,
)
from textlens.operators.analysis import most_frequent_lemmas
from textlens.operators.joins import lookup_join
from textlens.runtime import checkpoint, materialize

MAX_SUFFIX_LENGTH = 7
MIN_SUPPORT = 2

UNLISTED = "unlisted"


@dataclass(frozen=True)
class SuffixRules:
    """A materialized table of ``ending, cut, added, support``, with one rule per suffix."""

    table: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, min_support: int = MIN_SUPPORT) -> SuffixRules:
        """Learn rules from lowercase ``word, lemma`` rows. Each rule needs at least ``min_support`` examples.

        An edit is counted only for suffixes that cover all the characters it strips, which keeps irregular forms
        from becoming rules. Frequency ties are broken in favour of the smaller edit.
        """
        word, lemma = col("word"), col("lemma")
        lengths = sequence(lit(0), least(F.length(word), F.length(lemma)))
        prefix_length = array_max(
            F.filter(lengths, lambda length: left(word, length) == left(lemma, length))
        )
        edits = examples.dropna(subset=["word", "lemma"]).withColumn(
            "kept", prefix_length
        )
        edit_counts = (
            edits.select(
                _explode_suffixes(),
                (F.length(word) - col("kept")).alias("cut"),
                substr(lemma, col("kept") + 1).alias("added"),
            )
            .filter(col("cut") <= F.length("ending"))
            .groupBy("ending", "cut", "added")
            .agg(count("*").alias("support"))
            .filter(col("support") >= min_support)
        )
        top_edit = min_by(
            struct("cut", "added", "support"), struct(-col("support"), "cut", "added")
        )
        return cls(
            checkpoint(
                edit_counts.groupBy("ending")
                .agg(top_edit.alias("rule"))
                .select("ending", "rule.*")
            )
        )

    def predict(self, words: DataFrame) -> DataFrame:
        """Add the ``predicted`` lemma to rows of distinct words. The first letter is always preserved."""
        candidates = lookup_join(
            words.select("*", _explode_suffixes()), self.table, "ending", "left"
        )
        candidate_lemma = concat(left("word", F.length("word") - col("cut")), "added")
        longest_match = max_by(
            candidate_lemma, when(col("cut").isNotNull(), F.length("ending"))
        )
        return candidates.groupBy(*words.columns).agg(
            coalesce(longest_match, col("word")).alias("predicted")
        )


def build_word_list(
    documents: DataFrame, lexicon: DataFrame, tags: DataFrame | None = None
) -> DataFrame:
    """Return ``word, side, occurrences, lemma`` for each alphabetic word in the corpus or lexicon, in lowercase.

    Lexicon words are split into ``train`` and ``test`` by lemma, so no lemma leaks across splits. Other words
    are marked ``unlisted`` and get their most frequent lemma in the editor-annotated ``tags``, if any.
    """
    word, lemma = col("word"), col("lemma")
    normalized_word = lower_case(strip_possessive(col("token"))).alias("word")
    token_counts = (
        documents.select(explode(tokens(col("text"))).alias("token"))
        .groupBy("token")
        .count()
    )
    word_counts = token_counts.groupBy(normalized_word).agg(
        F.sum("count").alias("occurrences")
    )
    lemmas = (
        most_frequent_lemmas(lexicon)
        .toDF("word", "lemma")
        .filter(word == lower_case(word))
    )
    lemmas = lemmas.withColumn("lemma", lower_case(lemma)).withColumn(
        "side", sampling.side(sampling.sample_hash(lemma))
    )

    words = word_counts.join(lemmas, "word", "full").filter(
        word.rlike(LETTERS_ONLY_PATTERN)
    )
    if tags is not None:
        tag_counts = (
            tags.dropna(subset=["lemma"])
            .groupBy(normalized_word, lower_case(lemma).alias("lemma"))
            .count()
        )
        tag_lemmas = tag_counts.groupBy("word").agg(
            min_by(lemma, struct(-col("count"), lemma)).alias("tagged")
        )
        words = words.join(tag_lemmas, "word", "left").withColumn(
            "lemma", coalesce(lemma, "tagged")
        )
    return words.fillna({"side": UNLISTED, "occurrences": 0}).select(
        "word", "side", "occurrences", "lemma"
    )


def accuracy_by_split(predictions: DataFrame) -> DataFrame:
    """For each ``side``, count ``words`` with a known lemma and compute ``accuracy`` and the ``unchanged`` baseline."""
    metrics = {"accuracy": "predicted", "unchanged": "word"}
    aggs = (
        avg((col(column) == col("lemma")).cast("int")).alias(name)
        for name, column in metrics.items()
    )
    return (
        predictions.dropna(subset=["lemma"])
        .groupBy("side")
        .agg(count("*").alias("words"), *aggs)
    )


def as_lexicon(predictions: DataFrame) -> DataFrame:
    """Convert unlisted words to ``form, lemma, word_class, freq`` rows that can be appended to the lexicon."""
    columns = "word", "predicted", lit(None).cast("string"), "occurrences"
    return (
        predictions.filter(col("side") == UNLISTED)
        .select(*columns)
        .toDF("form", "lemma", "word_class", "freq")
    )


def infer_missing_entries(
    documents: DataFrame, lexicon: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Fit rules on the full lexicon and return lexicon rows for the unlisted corpus words that they change.

    A prediction may merge index terms but must not add or remove one. Entries are therefore excluded if their
    form or lemma is a stop word (case-insensitive) or is too short to be a term.
    """
    words = materialize(build_word_list(documents, lexicon))
    is_unlisted = col("side") == UNLISTED
    entries = as_lexicon(
        SuffixRules.fit(words.filter(~is_unlisted)).predict(words.filter(is_unlisted))
    )
    entries = entries.filter(col("form") != col("lemma"))
    for column in ("form", "lemma"):
        excluded_words = stop_words.select(lower_case(col("word")).alias(column))
        entries = lookup_join(
            entries.filter(is_term(col(column))),
            excluded_words,
            column,
            "anti",
            costly=True,
        )
    return entries.select("form", "lemma", "word_class", "freq")


def _explode_suffixes() -> Column:
    """Explode ``word`` into one ``ending`` row per proper suffix of length 0 to :data:`MAX_SUFFIX_LENGTH`."""
    max_len = greatest(least(F.length("word") - 1, lit(MAX_SUFFIX_LENGTH)), lit(0))
    return explode(
        transform(sequence(lit(0), max_len), lambda length: right("word", length))
    ).alias("ending")
