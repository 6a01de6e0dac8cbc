"""TF-IDF keyword extraction for documents and groups of texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    lit,
    posexplode,
    sort_array,
    struct,
    zip_with,
)

from textlens.operators import tfidf
from textlens.operators.joins import lookup_join
from textlens.operators.ranking import TOP_N, by_score, round_score, top_n
from textlens.runtime import checkpoint, get_shuffle_partitions, with_settings

# Use small partitions: counting and sorting short words takes over ten times their compressed size.
_TASK_BYTES = 8 << 20
_TASKS_PER_PARTITION = 8


def document_keywords(matrix: tfidf.TermMatrix, n: int = TOP_N) -> DataFrame:
    """Return ``doc_id, rank, term, weight`` for each document's top ``n`` terms by positive TF-IDF weight.

    Terms are ranked within each matrix row to avoid a shuffle.
    """
    entries = zip_with(
        "term_ids",
        "weights",
        lambda term_id, weight: struct(
            -round_score(weight), term_id.alias("term_id"), weight.alias("weight")
        ),
    )
    top_entries = F.slice(
        sort_array(F.filter(entries, lambda entry: entry["weight"] > 0)), 1, n
    )
    ranked_df = matrix.rows.select(
        "doc_id", posexplode(top_entries).alias("position", "cell")
    ).select(
        "doc_id", (col("position") + 1).alias("rank"), "cell.term_id", "cell.weight"
    )
    return tfidf.with_term_names(ranked_df, matrix.vocabulary).select(
        "doc_id", "rank", "term", "weight"
    )


def group_keywords(texts: DataFrame, group: str, n: int = TOP_N) -> DataFrame:
    """Return the top keywords as ``group, rank, word, tf, weight``, treating each group's ``words`` as one document."""
    # With a plain explode, Spark would evaluate the words a second time to filter out empty arrays early.
    words = texts.select(group, explode_outer("words").alias("word")).dropna(
        subset=["word"]
    )
    max_tasks = _TASKS_PER_PARTITION * get_shuffle_partitions(texts.sparkSession)
    partition_settings = {
        "spark.sql.files.maxPartitionBytes": str(4 * _TASK_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_TASK_BYTES),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(max_tasks),
    }
    with with_settings(texts.sparkSession, partition_settings):
        word_counts = checkpoint(
            words.groupBy(group, "word").agg(count("*").alias("tf"))
        )
    num_groups = word_counts.select(group).distinct().count()
    idf_weights = checkpoint(
        word_counts.groupBy("word").agg(
            tfidf.idf(lit(num_groups), count("*")).alias("idf")
        )
    )
    weighted_df = lookup_join(word_counts, idf_weights, "word").withColumn(
        "weight", col("tf") * col("idf")
    )
    return top_n(weighted_df, [group], [by_score("weight"), "word"], n).select(
        group, "rank", "word", "tf", "weight"
    )
