"""Discover out-of-vocabulary words in unsegmented Han text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    left,
    lit,
    log,
    regexp_extract_all,
    sequence,
    stack,
    substr,
    transform,
)

from textlens.operators.joins import lookup_join
from textlens.operators.ranking import round_score
from textlens.runtime import materialize


def discover_words(
    texts: DataFrame,
    dictionary: DataFrame,
    *,
    max_length: int = 4,
    min_occurrences: int = 5,
    min_cohesion: float = 3.0,
    min_entropy: float = 1.0,
) -> DataFrame:
    """Return ``word, occurrences, cohesion, left_entropy, right_entropy`` for likely words not in the dictionary.

    Candidates need both high cohesion and high branching entropy. Cohesion is the minimum pointwise mutual
    information (PMI) over all two-way splits. The entropies are computed over the adjacent characters on each
    side, with every boundary of a Han run counted as a distinct neighbour.
    """
    word = col("word")
    occurrences = col("occurrences")
    # Substrings that occur once contribute nothing to the entropy sums, and most long substrings occur only once.
    counts = materialize(
        _count_substrings(texts, max_length + 1).filter(
            occurrences >= min(2, min_occurrences)
        )
    )
    total_chars = counts.filter(word == "").agg(F.sum(occurrences)).first()[0] or 0
    frequent = counts.filter(
        (occurrences >= min_occurrences) & F.length(word).between(1, max_length)
    )

    splits = frequent.filter(F.length(word) > 1).join(
        dictionary.select("word"), "word", "left_anti"
    )
    splits = splits.withColumn("cut", explode(sequence(lit(1), F.length(word) - 1)))
    part_counts = frequent.filter(F.length(word) < max_length)
    for side, part in (
        ("start", left(word, col("cut"))),
        ("end", substr(word, col("cut") + 1)),
    ):
        splits = lookup_join(
            splits.withColumn(side, part),
            part_counts.toDF(side, f"{side}_count"),
            side,
            costly=True,
        )
    pmi = log(occurrences / col("start_count") * total_chars / col("end_count"))
    cohesion_scores = splits.groupBy("word", "occurrences").agg(
        F.min(pmi).alias("cohesion")
    )

    def compute_entropy(side: str) -> Column:
        return (log(occurrences) - coalesce(side, lit(0.0)) / occurrences).alias(
            f"{side}_entropy"
        )

    return (
        cohesion_scores.filter(round_score(col("cohesion")) >= min_cohesion)
        .join(_compute_neighbour_entropy_sums(counts), "word", "left")
        .select(
            "word",
            "occurrences",
            "cohesion",
            compute_entropy("left"),
            compute_entropy("right"),
        )
        .filter(round_score(least("left_entropy", "right_entropy")) >= min_entropy)
    )


def _count_substrings(texts: DataFrame, max_length: int) -> DataFrame:
    """Count substrings of Han runs up to ``max_length`` characters. The empty string is counted once per character."""
    windows = regexp_extract_all(
        "text", lit(rf"(?=(\p{{IsHan}}{{1,{max_length}}}))"), 1
    )
    prefixes = transform(
        sequence(lit(0), F.length("ahead")), lambda length: left("ahead", length)
    )
    substrings = texts.select(explode(windows).alias("ahead")).select(
        explode(prefixes).alias("word")
    )
    return substrings.groupBy("word").agg(count("*").alias("occurrences"))


def _compute_neighbour_entropy_sums(counts: DataFrame) -> DataFrame:
    """Sum ``n * ln(n)`` over the counts of each word's one-character ``left`` and ``right`` extensions."""
    n_log_n = col("occurrences") * log("occurrences")
    zero = lit(0.0)
    suffix = substr("word", lit(2))
    prefix = left("word", F.length("word") - 1)
    contributions = stack(lit(2), suffix, n_log_n, zero, prefix, zero, n_log_n)
    extensions = counts.filter(F.length("word") > 2).select(
        contributions.alias("word", "left", "right")
    )
    return extensions.groupBy("word").agg(
        F.sum("left").alias("left"), F.sum("right").alias("right")
    )
