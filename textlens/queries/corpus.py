"""Queries that analyse, count and weight the terms of a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textlens.operators import (
    analysis,
    keywords,
    profiling,
    sentences,
    tagging,
    tfidf,
    topics,
)
from textlens.operators.ranking import number_rows
from textlens.plans import corpus as corpus_jobs
from textlens.plans import language as language_jobs
from textlens.queries.warehouse import QueryContext
from textlens.runtime import repartition_small_scan
from textlens.sources.lines import read_words

CANDIDATE_VOCABULARY_SIZES = (20, 200, 2_000, 20_000, 200_000)


def tokenize_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each sentence in the corpus."""
    return analysis.tokenize_sentences(QueryContext(spark, folder).corpus())


def learn_abbreviations(spark: SparkSession, folder: str) -> DataFrame:
    """Detect abbreviations in the corpus: short words that are almost always followed by a full stop."""
    return sentences.learn_abbreviations(QueryContext(spark, folder).corpus())


def split_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Split each document into plain-text sentences without breaking after learned abbreviations."""
    ctx = QueryContext(spark, folder)
    return language_jobs.split_corpus(ctx.corpus(), ctx.output("sentences"))


def lemmatize(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each document's tokens with their most frequent lemmas."""
    ctx = QueryContext(spark, folder)
    return analysis.lemmatize(ctx.corpus(), ctx.lexicon)


def lemmatize_in_context(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each token a part-of-speech (POS) tag from its sentence context, and the lemma for that tag."""
    ctx = QueryContext(spark, folder)
    return tagging.lemmatize_in_context(
        ctx.corpus(), ctx.lexicon, ctx.table("token_tags")
    )


def tag_whole_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each token a POS tag and lemma, using abbreviation-aware sentence boundaries."""
    ctx = QueryContext(spark, folder)
    return language_jobs.tag_corpus(
        ctx.corpus(), ctx.lexicon, ctx.table("token_tags"), ctx.output("tokens")
    )


def guess_lemmas(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a lemma for each word in the corpus and lexicon using learned suffix rules."""
    ctx = QueryContext(spark, folder)
    return language_jobs.predict_lemmas(
        ctx.corpus(), ctx.lexicon, ctx.table("token_tags"), ctx.output("lemmas")
    )


def normalize_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the multilingual documents to lowercase alphabetic terms."""
    return analysis.normalize_terms(
        repartition_small_scan(QueryContext(spark, folder).table("documents"))
    )


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's tokens, excluding those listed in the stop-word file."""
    ctx = QueryContext(spark, folder)
    return analysis.remove_stop_words(
        ctx.corpus(), read_words(spark, ctx.stop_word_file)
    )


def documents_to_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's index terms in their original order."""
    ctx = QueryContext(spark, folder)
    return ctx.analyzer.terms(ctx.corpus("title"))


def filter_min_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the term lists of documents that meet the minimum term count for the matrix."""
    return analysis.filter_min_terms(documents_to_terms(spark, folder))


def count_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Count documents before and after filtering by minimum term count."""
    return profiling.count_documents(QueryContext(spark, folder).bags())


def assign_doc_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive matrix row IDs in ``doc_id`` order and return them with the document titles."""
    filtered_docs = tfidf.filter_by_min_terms(
        QueryContext(spark, folder).bags("title")
    ).select("doc_id", "title")
    return number_rows(filtered_docs, "doc_id", "row_id").select(
        "doc_id", "row_id", "title"
    )


def build_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20,000 most frequent terms with their IDs and corpus counts."""
    return QueryContext(spark, folder).vocabulary.select(
        "term_id", "term", "corpus_count"
    )


def fit_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document frequency and IDF of each vocabulary term."""
    return QueryContext(spark, folder).vocabulary.select(
        "term_id", "term", "doc_freq", "idf"
    )


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return sparse raw term counts per document, with out-of-vocabulary occurrences counted in ``ignored``."""
    rows = tfidf.fit_tfidf_matrix(QueryContext(spark, folder).bags()).rows
    return rows.select(
        "doc_id",
        "term_ids",
        "counts",
        (col("length") - tfidf.known_count()).alias("ignored"),
    )


def tfidf_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the TF-IDF matrix in long format, with one row per document and term."""
    return tfidf.fit_tfidf_matrix(QueryContext(spark, folder).bags()).cells("doc_id")


def document_term_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Write the TF-IDF matrix with its vocabulary, IDF weights and titles, and return its sparse rows."""
    ctx = QueryContext(spark, folder)
    bags = corpus_jobs.analyse(ctx.corpus("title"), ctx.stop_word_file, ctx.lexicon)
    with ctx.store("matrix").commit() as commit:
        return corpus_jobs.store_matrix(bags, commit).rows.select(
            "doc_id", "title", "term_ids", "weights"
        )


def context_term_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Write a TF-IDF matrix using POS-aware lemmatization, and return the term lists and matrix rows."""
    ctx = QueryContext(spark, folder)
    tags = ctx.table("token_tags")
    output = ctx.output("matrix")
    return corpus_jobs.build_context_matrix(
        ctx.corpus("title"), ctx.lexicon, tags, output, ctx.stop_word_file
    )


def guessed_term_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return TF-IDF rows, using learned suffix rules to lemmatize words missing from the lexicon."""
    ctx = QueryContext(spark, folder)
    documents = ctx.corpus("title")
    output = ctx.output("matrix")
    matrix = corpus_jobs.build_guessed_matrix(
        documents, ctx.lexicon, output, ctx.stop_word_file
    )
    return matrix.rows.select("doc_id", "title", "term_ids", "weights")


def top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's top 10 terms by TF-IDF weight."""
    return keywords.document_keywords(QueryContext(spark, folder).matrix)


def vocabulary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute corpus coverage for five candidate vocabulary sizes."""
    return profiling.vocabulary_coverage(
        QueryContext(spark, folder).bags(), CANDIDATE_VOCABULARY_SIZES
    )


def approx_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent terms and their approximate counts using bounded memory."""
    ctx = QueryContext(spark, folder)
    return profiling.frequent_terms(ctx.analyzer.terms(ctx.corpus()))


def approx_corpus_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct term counts and document lengths, per week and overall."""
    return profiling.weekly_profile(QueryContext(spark, folder).bags("added_at"))


def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Join each labelled document's TF-IDF row to its latest topic."""
    ctx = QueryContext(spark, folder)
    labelled_rows = topics.attach_labels(ctx.matrix.rows, ctx.table("doc_topics"))
    return labelled_rows.select("doc_id", "topic", "term_ids", "weights")


def topic_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's topic with a naive Bayes model trained on the labelled documents."""
    ctx = QueryContext(spark, folder)
    return topics.classify_by_terms(ctx.matrix, ctx.table("doc_topics"))
