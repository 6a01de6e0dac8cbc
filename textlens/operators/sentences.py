"""Sentence segmentation with unsupervised abbreviation detection (Kiss and Strunk, 2006)."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    floor,
    get,
    length,
    lit,
    log2,
    ltrim,
    overlay,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    reverse,
    rtrim,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from textlens.functions.binding import let
from textlens.functions.text import (
    LETTERS_ONLY_PATTERN,
    TOKEN_PATTERN,
    WHITESPACE,
    tokenize_by_sentence,
    tokens,
)
from textlens.operators.joins import salted_join
from textlens.operators.ranking import round_score
from textlens.runtime import get_broadcast_limit, materialize, measure_size

# Assumed probability that a period follows an abbreviation, and the minimum score to classify a word as one.
DOTTED_SHARE = 0.99
MIN_SCORE = 0.3

# Abbreviation lists up to this size are inlined in the query plan to avoid shuffling the texts.
_INLINE_LIST_BYTES = 200_000


def learn_abbreviations(
    documents: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``word, occurrences, dotted, score`` for short words that are almost always followed by a period.

    The score is the log-likelihood ratio of that hypothesis against the corpus-wide trailing-period rate, scaled by
    ``exp(-length)``. Words are case-sensitive. The result is empty if all tokens or none have a trailing period.
    """
    raw_token = explode(
        regexp_extract_all("text", lit(rf"{TOKEN_PATTERN}\.?"), 0)
    ).alias("written")
    counts = materialize(
        documents.select(raw_token)
        .groupBy(rtrim("written", lit(".")).alias("word"))
        .agg(
            count("*").alias("occurrences"),
            count_if(col("written").endswith(".")).alias("dotted"),
        )
    )
    total_tokens, total_dotted = counts.agg(
        F.sum("occurrences"), F.sum("dotted")
    ).first()
    if not total_dotted or total_dotted == total_tokens:
        return counts.limit(0).withColumn("score", lit(0.0))

    base_rate = total_dotted / total_tokens
    dotted = col("dotted")
    dotted_llr = math.log(DOTTED_SHARE / base_rate)
    undotted_llr = math.log((1 - DOTTED_SHARE) / (1 - base_rate))
    score = (
        2
        * (dotted * dotted_llr + (col("occurrences") - dotted) * undotted_llr)
        * exp(-length("word"))
    )
    return counts.withColumn("score", score).filter(
        (round_score(score) >= min_score) & col("word").rlike(LETTERS_ONLY_PATTERN)
    )


def split_sentences(documents: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """Return ``doc_id, sentence_no, start, sentence, token_count`` for each sentence of ``text`` that has a token.

    A sentence ends at a line feed, or at ``.``, ``!`` or ``?`` before whitespace, except for a period after a
    ``word`` in the materialized ``abbreviations`` table. Terminal punctuation is kept and outer whitespace is trimmed.
    ``start`` is the sentence's zero-based offset in the text, in code points.
    """
    pieces, is_abbreviation = _split_at_terminators(documents, abbreviations)
    segments = _merge_abbreviation_splits(col("pieces"), is_abbreviation)
    exploded = pieces.select(
        "doc_id",
        posexplode_outer(let(segments, _sentence_spans)).alias("sentence_no", "found"),
    )
    return exploded.filter(col("found").isNotNull()).select(
        "doc_id", "sentence_no", "found.*"
    )


def mask_abbreviation_periods(
    documents: DataFrame, abbreviations: DataFrame
) -> DataFrame:
    """Return ``doc_id, text``, replacing each abbreviation period that :func:`split_sentences` skips with a space.

    Tokens and their offsets are preserved, so downstream steps that split on every period see whole sentences.
    Null text stays null.
    """
    pieces, is_abbreviation = _split_at_terminators(documents, abbreviations)

    def mask_period(piece: Column) -> Column:
        masked = overlay(piece, lit(" "), length(piece))
        return when(is_abbreviation(_word_before_period(piece)), masked).otherwise(
            piece
        )

    return pieces.select(
        "doc_id", array_join(transform("pieces", mask_period), "").alias("text")
    )


def remap_tag_positions(
    tags: DataFrame, documents: DataFrame, masked_docs: DataFrame
) -> DataFrame:
    """Remap each tag's ``sentence_no, position`` from ``documents`` to their :func:`mask_abbreviation_periods` output.

    Tags that do not point to a token are dropped. Each window partition holds only one document's sentences.
    """

    def get_offsets(texts: DataFrame) -> DataFrame:
        sizes = posexplode(transform(tokenize_by_sentence(col("text")), size)).alias(
            "sentence_no", "size"
        )
        token_offset = F.sum("size").over(
            Window.partitionBy("doc_id").orderBy("sentence_no")
        ) - col("size")
        return texts.select("doc_id", sizes).withColumn("start", token_offset)

    doc_window = Window.partitionBy("doc_id").orderBy("start")
    masked_offsets = get_offsets(masked_docs).select(
        "doc_id", "start", struct("sentence_no", "start").alias("whole")
    )
    aligned = get_offsets(documents).join(masked_offsets, ["doc_id", "start"], "left")
    mapping = struct(
        "size", "start", F.max("whole").over(doc_window).alias("whole")
    ).alias("_move")
    joined = salted_join(
        tags,
        materialize(aligned.select("doc_id", "sentence_no", mapping)),
        ["doc_id", "sentence_no"],
    )
    position = (col("position") + col("_move.start") - col("_move.whole.start")).cast(
        "int"
    )
    return (
        joined.filter(col("position").between(0, col("_move.size") - 1))
        .withColumns(
            {"sentence_no": col("_move.whole.sentence_no"), "position": position}
        )
        .select(tags.columns)
    )


def _split_at_terminators(
    documents: DataFrame, abbreviations: DataFrame
) -> tuple[DataFrame, Callable[[Column], Column]]:
    """Return each ``doc_id`` with its text split into ``pieces``, and an abbreviation predicate valid for those rows."""
    pieces = documents.select(
        "doc_id", split("text", r"(?<=\n)|(?<=[.!?])(?=\s)").alias("pieces")
    )
    words = abbreviations.select("word").filter(col("word") != "")
    if measure_size(words).bytes <= min(
        _INLINE_LIST_BYTES, get_broadcast_limit(documents.sparkSession)
    ):
        word_list = words.toArrow()["word"].to_pylist()
        return pieces, lambda word: word.isin(word_list)
    candidates = pieces.select(
        "doc_id",
        explode(array_distinct(transform("pieces", _word_before_period))).alias("word"),
    )
    matches = (
        salted_join(candidates, words, "word", "semi")
        .groupBy("doc_id")
        .agg(collect_list("word").alias("own"))
    )
    return pieces.join(matches, "doc_id", "left"), lambda word: array_contains(
        coalesce("own", array()), word
    )


def _word_before_period(piece: Column) -> Column:
    """Return the token before a trailing period, or an empty string. The token pattern also matches in reverse."""
    return reverse(regexp_extract(reverse(piece), rf"\A\.({TOKEN_PATTERN})", 1))


def _merge_abbreviation_splits(
    pieces: Column, is_abbreviation: Callable[[Column], Column]
) -> Column:
    """Merge each piece that ends in an abbreviation with the next piece."""

    def get_end_index(piece: Column, i: Column) -> Column:
        return when(
            (i == size(pieces) - 1) | ~is_abbreviation(_word_before_period(piece)),
            i + 1,
        )

    def build_segments(ends: Column) -> Column:
        def concat_pieces(end: Column, i: Column) -> Column:
            start = coalesce(get(ends, i - 1), lit(0))
            return array_join(F.slice(pieces, start + 1, end - start), "")

        return transform(ends, concat_pieces)

    return let(array_compact(transform(pieces, get_end_index)), build_segments)


def _sentence_spans(stretches: Column) -> Column:
    """Return ``start, sentence, token_count`` for a text's consecutive segments, dropping those with no tokens."""

    def build_span(segment: Column, end: Column) -> Column:
        start = end - length(ltrim(segment, lit(WHITESPACE)))
        sentence = btrim(segment, lit(WHITESPACE))
        return struct(
            start.alias("start"),
            sentence.alias("sentence"),
            size(tokens(segment)).alias("token_count"),
        )

    ends = let(transform(stretches, length), _prefix_sums)
    return F.filter(
        zip_with(stretches, ends, build_span), lambda span: span["token_count"] > 0
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by recursive doubling, since appending one element at a time would take quadratic time."""

    def add_shifted(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc, lambda total, i: total + coalesce(get(acc, i - stride), lit(0))
        )

    nullable = numbers.cast("array<int>")
    return aggregate(
        sequence(lit(0), floor(log2(size(numbers))).cast("int")), nullable, add_shifted
    )
