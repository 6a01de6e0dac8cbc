"""Profiling statistics for an analysed corpus, computed before modelling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    spark_partition_id,
    trunc,
    try_divide,
    when,
)

from textlens.functions.dates import utc_day
from textlens.operators import tfidf
from textlens.operators.analysis import filter_min_terms
from textlens.runtime import broadcast_if_small, cached, checkpoint

# 2^14 HyperLogLog registers keep the standard error of distinct counts below 1%.
_DISTINCT_SKETCH_BITS = 14

# Gives quantiles a rank error of about 0.1%.
_QUANTILE_SKETCH_SIZE = 4_000

# The error of a frequent-items sketch that tracks n items is at most (this constant / n) * total count.
_FREQUENT_ITEMS_ERROR = 3.5 * 0.75

# Number of per-task sketches merged in each group before the final merge.
_SKETCHES_PER_MERGE = 256


def count_documents(bags: DataFrame) -> DataFrame:
    """Return one row of document counts by length, plus the occurrences and distinct terms of ``kept`` documents."""
    length = col("length")
    has_min_terms = length >= tfidf.MIN_TERMS
    is_document = col("term") == tfidf.ALL_TERMS_SENTINEL
    per_term = (
        tfidf.explode_term_counts(bags, "length")
        .groupBy("term", least(length, lit(tfidf.MIN_TERMS)).alias("length"))
        .agg(count("*").alias("documents"), F.sum("tf").alias("tf"))
    )
    return per_term.agg(
        _sum_where("documents", is_document).alias("analysed"),
        _sum_where("documents", is_document & (length == 0)).alias("without_terms"),
        _sum_where("documents", is_document & (length == 1)).alias("one_term"),
        _sum_where("documents", is_document & has_min_terms).alias("kept"),
        _sum_where("tf", is_document & has_min_terms).alias("occurrences"),
        count_if(~is_document & has_min_terms).alias("distinct_terms"),
    )


def vocabulary_coverage(bags: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """For each candidate ``vocab_size``, count its terms, the occurrences and matrix cells that they cover,
    and the documents that it would leave empty.

    Each vocabulary is a prefix of the largest, so the terms are ranked only once for all sizes.
    """
    max_size = max(sizes)
    with cached(tfidf.filter_by_min_terms(bags)) as filtered_bags:
        vocabulary = checkpoint(
            tfidf.select_top_vocabulary(tfidf.term_statistics(filtered_bags), max_size)
        )
        documents = (
            filtered_bags.select("doc_id", inline("bag"))
            .join(
                broadcast_if_small(vocabulary.select("term", "term_id")), "term", "left"
            )
            .groupBy("doc_id")
            .agg(F.min("term_id").alias("term_id"), F.sum("tf").alias("length"))
        )
        by_min_term_id = checkpoint(
            documents.groupBy("term_id").agg(
                count("*").alias("documents"), F.sum("length").alias("length")
            )
        )

    in_vocabulary = coalesce(col("term_id") < col("vocab_size"), lit(False))
    placeholder_row = bags.sparkSession.range(0, 1, numPartitions=1).select()
    statistics = vocabulary.unionByName(by_min_term_id, True).unionByName(
        placeholder_row, True
    )
    return (
        statistics.withColumn("vocab_size", explode(lit(sorted(set(sizes)))))
        .groupBy("vocab_size")
        .agg(
            count(when(in_vocabulary, col("term"))).alias("terms"),
            _sum_where("corpus_count", in_vocabulary).alias("covered"),
            try_divide(
                _sum_where("corpus_count", in_vocabulary), F.sum("length")
            ).alias("coverage"),
            _sum_where("doc_freq", in_vocabulary).alias("cells"),
            _sum_where("documents", ~in_vocabulary).alias("empty_docs"),
        )
    )


def frequent_terms(documents: DataFrame, share: float = 1 / 5_000) -> DataFrame:
    """Return ``term, estimate`` for the ``terms`` with more than ``share`` of all occurrences, in bounded memory.

    No term below half that share is reported, and the estimation error is at most a quarter of it.
    Tasks shuffle fixed-size sketches instead of a count for every rare term.
    """
    max_tracked = math.ceil(_FREQUENT_ITEMS_ERROR * 4 / share)
    occurrences = filter_min_terms(documents, tfidf.MIN_TERMS).select(
        explode("terms").alias("term")
    )
    sketches = (
        _with_merge_group(occurrences)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(term, {max_tracked})").alias("sketch"),
            count("*").alias("total"),
        )
    )
    # Group by a constant so that an empty corpus yields no rows rather than an unusable empty sketch.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_terms = inline(
        expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})")
    ).alias("term", "estimate")
    return (
        merged.select("total", top_terms)
        .filter(col("estimate") > 0.75 * share * col("total"))
        .drop("total")
    )


def weekly_profile(bags: DataFrame) -> DataFrame:
    """Return document and occurrence counts, approximate distinct terms and length quantiles per ``period``.

    A period is a UTC week of ``added_at`` (labelled by its Monday), 'undated' or 'all'. Every metric is a
    fixed-size, mergeable aggregate, so high-volume weeks do not cause skew.
    """
    week = coalesce(
        trunc(utc_day(col("added_at")), "week").cast("string"), lit("undated")
    )
    is_document = col("term") == tfidf.ALL_TERMS_SENTINEL
    length = when(is_document, col("tf"))
    sketches = (
        _with_merge_group(
            tfidf.explode_term_counts(bags.withColumn("week", week), "week")
        )
        .groupBy("week", "merge_group")
        .agg(
            count(length).alias("docs"),
            F.sum(length).alias("occurrences"),
            hll_sketch_agg(
                when(~is_document, col("term")), _DISTINCT_SKETCH_BITS
            ).alias("terms"),
            kll_sketch_agg_bigint(length, _QUANTILE_SKETCH_SIZE).alias("lengths"),
        )
    )
    length_sketch = kll_merge_agg_bigint("lengths", _QUANTILE_SKETCH_SIZE)
    return (
        sketches.withColumn("period", explode(array("week", lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("docs").alias("docs"),
            F.sum("occurrences").alias("occurrences"),
            hll_sketch_estimate(hll_union_agg("terms")).alias("distinct_terms"),
            kll_sketch_get_quantile_bigint(length_sketch, lit(0.5)).alias(
                "median_terms"
            ),
            kll_sketch_get_quantile_bigint(length_sketch, lit(0.99)).alias("p99_terms"),
        )
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "merge_group", floor(spark_partition_id() / _SKETCHES_PER_MERGE)
    )


def _sum_where(column: str, condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col(column))), lit(0))
