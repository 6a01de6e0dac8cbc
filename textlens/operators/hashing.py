"""Vocabulary-free term counts and IDF weights using feature hashing (Weinberger et al., 2009)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    col,
    count,
    inline_outer,
    lit,
    unwrap_udt,
    when,
)

from textlens.operators.tfidf import idf

BUCKETS = 1 << 20

# Sentinel bucket that holds the total document count in the statistics, including empty documents.
ANY_BUCKET = -1


def hash_words(documents: DataFrame, num_buckets: int = BUCKETS) -> DataFrame:
    """Replace ``words`` with ascending MurmurHash3 ``buckets`` and their ``counts``, summed on hash collisions."""
    hashed_df = HashingTF(
        inputCol="words", outputCol="_hashed", numFeatures=num_buckets
    ).transform(documents)
    sparse_vector = unwrap_udt("_hashed")
    columns = {
        "buckets": sparse_vector["indices"],
        "counts": sparse_vector["values"].cast("array<bigint>"),
    }
    return hashed_df.withColumns(columns).drop("words", "_hashed")


def bucket_counts(
    hashed_df: DataFrame, *columns: str, keep_wordless: bool = False
) -> DataFrame:
    """Explode each document into ``bucket, tf`` rows. ``keep_wordless`` retains empty documents with nulls in both."""
    inline = inline_outer if keep_wordless else F.inline
    return hashed_df.select(
        *columns, inline(arrays_zip("buckets", "counts")).alias("bucket", "tf")
    )


def bucket_statistics(
    hashed_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate term frequency (``tf``) and document frequency (``documents``) by group and ``bucket``.

    An :data:`ANY_BUCKET` row counts all documents in a group. The output size is bounded by groups times
    buckets, and statistics from disjoint sets of documents are additive.
    """
    with_sentinel_df = hashed_df.withColumns(
        {
            "buckets": array_append("buckets", ANY_BUCKET),
            "counts": array_append("counts", lit(0).cast("bigint")),
        }
    )
    by_bucket = bucket_counts(with_sentinel_df, *group_cols).groupBy(
        *group_cols, "bucket"
    )
    return by_bucket.agg(F.sum("tf").alias("tf"), count("*").alias("documents"))


def bucket_idf(stats_df: DataFrame, min_doc_freq: int = 0) -> DataFrame:
    """Compute ``bucket, doc_freq, idf`` from materialized statistics. IDF is 0 for buckets below ``min_doc_freq``."""
    doc_freq = col("doc_freq")
    weight = when(
        doc_freq >= min_doc_freq, idf(lit(document_count(stats_df)), doc_freq)
    ).otherwise(0.0)
    buckets_df = stats_df.filter(col("bucket") != ANY_BUCKET)
    return (
        buckets_df.groupBy("bucket")
        .agg(F.sum("documents").alias("doc_freq"))
        .withColumn("idf", weight)
    )


def document_count(stats_df: DataFrame) -> int:
    """Return the number of documents the statistics were computed from."""
    return (
        stats_df.filter(col("bucket") == ANY_BUCKET).agg(F.sum("documents")).first()[0]
        or 0
    )
