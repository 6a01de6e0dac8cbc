"""Spelling suggestions for out-of-vocabulary search terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    col,
    count_distinct,
    explode,
    flatten,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from textlens.functions.text import lower_case
from textlens.operators.analysis import lemmatize_tokens
from textlens.operators.search import (
    DOCS_FOR_QUERY,
    DOCS_FOR_TERM,
    SIMILAR_TERMS,
    filter_by_kind,
)
from textlens.runtime import broadcast_if_small, checkpoint

_INDEXED_PREFIX_LENGTH = 7


def suggest_terms(
    requests: DataFrame, vocabulary: DataFrame, lexicon: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return ``asked, requests, cleaned, suggestion, distance`` for each out-of-vocabulary search term.

    ``cleaned`` is the trimmed, lemmatized, lowercased input. ``suggestion`` is the closest term by edit ``distance``,
    with ties broken by lowest ``term_id``; both are null if no term is within ``max_edits``. Strings within that
    distance share a deletion variant of their prefixes (symmetric delete), so an equi-join finds every candidate.
    """
    query_terms = when(col("kind") == DOCS_FOR_QUERY, col("terms")).otherwise(
        array("phrase")
    )
    unknown_terms = (
        filter_by_kind(requests, SIMILAR_TERMS, DOCS_FOR_TERM, DOCS_FOR_QUERY)
        .select("request_id", explode(query_terms).alias("asked"))
        .filter(col("asked").rlike(r"\S"))
        .join(
            broadcast_if_small(vocabulary.select(col("term").alias("asked"))),
            "asked",
            "left_anti",
        )
        .groupBy("asked")
        .agg(count_distinct("request_id").alias("requests"))
        .withColumn("token", btrim("asked", lit(" \t\n\v\f\r")))
    )
    cleaned = lower_case(col("lemma")).alias("cleaned")
    cleaned_terms = checkpoint(
        lemmatize_tokens(unknown_terms, lexicon).select("asked", "requests", cleaned)
    )

    variant_index = checkpoint(
        vocabulary.select("term_id", "term", _deletion_variants("term", max_edits))
    )
    distance = levenshtein("cleaned", "term", max_edits)
    nearest = F.min(
        struct("distance", "term_id", col("term").alias("suggestion"))
    ).alias("nearest")
    suggestions = (
        cleaned_terms.select("cleaned")
        .distinct()
        .select("cleaned", _deletion_variants("cleaned", max_edits))
        .join(broadcast_if_small(variant_index), "variant")
        .withColumn("distance", distance)
        .filter(col("distance") >= 0)
        .groupBy("cleaned")
        .agg(nearest)
    )
    return cleaned_terms.join(suggestions, "cleaned", "left").select(
        *cleaned_terms.columns, "nearest.suggestion", "nearest.distance"
    )


def _deletion_variants(column: str, max_deletions: int) -> Column:
    """Explode a word's prefix into one ``variant`` row per result of deleting up to ``max_deletions`` characters."""

    def delete_one_char(word: Column) -> Column:
        positions = sequence(lit(1), length(word) + 1)
        return transform(positions, lambda pos: overlay(word, lit(""), pos, 1))

    variants = array(substring(column, 1, _INDEXED_PREFIX_LENGTH))
    for _ in range(max_deletions):
        variants = array_distinct(flatten(transform(variants, delete_one_char)))
    return explode(variants).alias("variant")
