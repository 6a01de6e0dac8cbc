"""Extractive summarization: select the sentences most similar to their document in concept space."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from textlens.functions import vectors
from textlens.operators import tfidf
from textlens.operators.analysis import Analyzer
from textlens.operators.lsa import MIN_NORM, ConceptModel, unit_vectors
from textlens.operators.ranking import by_score, top_n

SUMMARY_SENTENCES = 3

_SENTENCE_KEY = ("doc_id", "sentence_no")


def summarize(
    model: ConceptModel,
    analyzer: Analyzer,
    sentences: DataFrame,
    n: int = SUMMARY_SENTENCES,
) -> DataFrame:
    """Return ``doc_id, rank, sentence_no, sentence, score`` for the ``n`` sentences most similar to their document.

    ``sentences`` has ``doc_id, sentence_no, sentence``, and ``analyzer`` must be the one used to fit the model.
    ``score`` is cosine similarity. Sentences and documents with near-zero embeddings are excluded. Sentences are
    deduplicated within each document, and ties go to the earlier sentence.
    """
    unique_sentences = sentences.groupBy("doc_id", "sentence").agg(
        F.min("sentence_no").alias("sentence_no")
    )
    bags = analyzer.bags(
        unique_sentences.withColumn("text", col("sentence")), _SENTENCE_KEY
    )
    tfidf_rows = tfidf.vectorize(bags, model.vocabulary, _SENTENCE_KEY)
    # Join document vectors while the sentences are still sparse to avoid shuffling sentence embeddings.
    with_doc_vectors = tfidf_rows.drop("counts", "length").join(
        unit_vectors(model.documents).select("doc_id", "vector"), "doc_id"
    )
    embedded = model.basis.project(with_doc_vectors, _SENTENCE_KEY).filter(
        col("norm") >= MIN_NORM
    )
    cosine = vectors.total(vectors.multiply(col("embedding"), col("vector"))) / col(
        "norm"
    )
    scored = embedded.select(*_SENTENCE_KEY, "sentence", cosine.alias("score"))
    top_sentences = top_n(scored, ["doc_id"], [by_score("score"), "sentence_no"], n)
    return top_sentences.select("doc_id", "rank", "sentence_no", "sentence", "score")
