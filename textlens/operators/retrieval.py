"""Evaluation of topic retrieval for different numbers of concepts, against a TF-IDF baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    arrays_zip,
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    element_at,
    explode,
    inline,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from textlens.functions import vectors
from textlens.operators import matching, tfidf
from textlens.operators.dense import mean_vectors
from textlens.operators.joins import lookup_join
from textlens.operators.lsa import MIN_NORM, ConceptModel
from textlens.operators.ranking import round_score
from textlens.operators.topics import split_labels
from textlens.pieces import small_batches
from textlens.runtime import checkpoint, materialize

CANDIDATE_SIZES = (10, 25, 50, 100, 200)

# Sentinel value of k for the plain TF-IDF baseline.
TERM_BASELINE = 0


def evaluate_retrieval(
    matrix: tfidf.TermMatrix, labels: DataFrame, sizes: Sequence[int] = CANDIDATE_SIZES
) -> DataFrame:
    """Return ``k, topic, relevant, average_precision`` for :data:`TERM_BASELINE` and each size.

    Only topics present in both splits are evaluated. One model is fitted at the largest size and truncated for the
    others. Vectors are L2-normalized. A topic's query is the centroid of its training documents, and ranks all test
    documents, including ties.
    """
    sizes = sorted(set(sizes) - {TERM_BASELINE})
    labelled = materialize(
        matrix.rows.select("doc_id", "term_ids", "weights").join(
            split_labels(labels), "doc_id"
        )
    )
    counts = labelled.groupBy("topic").agg(
        count_if(_is_test()).alias("relevant"), count("*").alias("all")
    )
    topics = counts.filter(col("relevant").between(1, col("all") - 1))
    queries = topics.select(
        explode(lit([TERM_BASELINE, *sizes])).alias("k"), "topic", "relevant"
    )

    scores = _scores_by_terms(labelled)
    with small_batches(labelled.sparkSession):
        if sizes:
            embedded = ConceptModel.fit(matrix, sizes[-1]).basis.project(
                labelled, ["doc_id"]
            )
            scores = scores.unionByName(
                _scores_by_concepts(materialize(embedded), sizes)
            )
        return _average_precision(
            scores, checkpoint(queries), labelled.filter(_is_test()).count()
        )


def best_size(evaluation: DataFrame) -> DataFrame:
    """Return ``k, topics, mean_average_precision`` and a ``best`` flag. Ties go to the smaller ``k``."""
    mean = avg("average_precision").alias("mean_average_precision")
    by_size = evaluation.groupBy("k").agg(count("*").alias("topics"), mean)
    best_k = by_size.agg(
        max_by("k", struct(round_score(col("mean_average_precision")), -col("k")))
    )
    return by_size.withColumn("best", col("k") == best_k.scalar())


def _scores_by_concepts(embedded: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return ``k, topic, own_topic, score``. Queries are zero-padded so that one matrix product covers all sizes."""
    embedding, k = col("embedding"), col("k")
    training = embedded.filter(~_is_test()).select(
        "topic", "embedding", explode(lit(list(sizes))).alias("k")
    )
    sliced = training.withColumns(
        {
            "width": F.size(embedding),
            "vector": _normalize_vector(F.slice(embedding, 1, k)),
        }
    )
    padded = concat(
        _normalize_vector(col("vector")), array_repeat(lit(0.0), col("width") - k)
    )
    queries = mean_vectors(sliced, ["k", "topic", "width"], "vector").select(
        "k", "topic", padded.alias("vector")
    )

    norms = array(*(vectors.norm(F.slice(embedding, 1, size)) for size in sizes))
    test_docs = (
        embedded.filter(_is_test())
        .select("topic", norms, embedding)
        .toDF("own_topic", "lengths", "vector")
    )
    norm = element_at("lengths", array_position(lit(list(sizes)), k).cast("int"))
    score = _divide_by_norm(col("score"), norm).alias("score")
    return matching.score_rows(test_docs, queries).select(
        "k", "topic", "own_topic", score
    )


def _scores_by_terms(labelled: DataFrame) -> DataFrame:
    """Return ``k, topic, own_topic, score`` for each query and test document that share a term."""
    entries = inline(arrays_zip("term_ids", "weights")).alias("term_id", "weight")
    normalized = labelled.withColumn("weights", _normalize_vector(col("weights")))
    training = normalized.filter(~_is_test()).select("topic", entries)
    sums = checkpoint(
        training.groupBy("topic", "term_id").agg(F.sum("weight").alias("sum"))
    )
    doc_counts = labelled.filter(~_is_test()).groupBy("topic").count()
    norms = (
        sums.groupBy("topic")
        .agg(sqrt(F.sum(col("sum") ** 2)).alias("length"))
        .join(doc_counts, "topic")
    )
    query_weight = _divide_by_norm(
        col("sum") / col("count"), col("length") / col("count")
    ).alias("asked")
    queries = checkpoint(
        lookup_join(sums, checkpoint(norms), "topic").select(
            "topic", "term_id", query_weight
        )
    )

    test_entries = normalized.filter(_is_test()).select(
        "doc_id", col("topic").alias("own_topic"), entries
    )
    pairs = lookup_join(test_entries, queries, "term_id").groupBy(
        "doc_id", "own_topic", "topic"
    )
    scored = pairs.agg(F.sum(col("weight") * col("asked")).alias("score"))
    return scored.select(lit(TERM_BASELINE).alias("k"), "topic", "own_topic", "score")


def _average_precision(
    scores: DataFrame, queries: DataFrame, num_test: int
) -> DataFrame:
    """Compute average precision from counts per rounded score, so no query sorts more than two million rows."""
    query_key = ["k", "topic"]
    score = round_score(col("score"))
    counts = count("*").alias("documents"), count_if(
        col("own_topic") == col("topic")
    ).alias("hits")
    histogram = checkpoint(
        scores.filter(score != 0).groupBy(*query_key, score.alias("level")).agg(*counts)
    )

    def remainder(total: Column, name: str) -> Column:
        return (total - zeroifnull(F.sum(name))).alias(name)

    # All other test documents score 0.
    grouped = queries.join(histogram, query_key, "left").groupBy(
        *query_key, "relevant", lit(0.0).alias("level")
    )
    zeros = grouped.agg(
        remainder(lit(num_test), "documents"), remainder(col("relevant"), "hits")
    ).drop("relevant")
    cumulative_window = Window.partitionBy(*query_key).orderBy(desc("level"))
    precision = try_divide(
        F.sum("hits").over(cumulative_window),
        F.sum("documents").over(cumulative_window),
    )
    gains = histogram.unionByName(zeros).select(
        *query_key, (col("hits") * precision).alias("gain")
    )
    by_query = queries.join(gains, query_key).groupBy(*query_key, "relevant")
    return by_query.agg((F.sum("gain") / col("relevant")).alias("average_precision"))


def _is_test() -> Column:
    return col("side") == "test"


def _divide_by_norm(value: Column, norm: Column) -> Column:
    return when(norm >= MIN_NORM, value / norm).otherwise(0.0)


def _normalize_vector(vector: Column) -> Column:
    """L2-normalize a vector, or return a zero vector if its norm is below ``MIN_NORM``."""
    return vectors.multiply(
        vector,
        array_repeat(_divide_by_norm(lit(1.0), vectors.norm(vector)), F.size(vector)),
    )
