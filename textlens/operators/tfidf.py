"""Vocabulary, inverse document frequency and the sparse document-term matrix."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    first,
    inline,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    when,
)

from textlens.operators import lookup
from textlens.operators.analysis import DOC_KEY
from textlens.operators.joins import lookup_join
from textlens.operators.ranking import number_rows
from textlens.pieces import small_batches
from textlens.runtime import (
    cached,
    checkpoint,
    materialize,
    measure_size,
    get_worker_broadcast_limit,
)

log = logging.getLogger(__name__)

VOCABULARY_SIZE = 20_000
MIN_TERMS = 2

# Sentinel term for the corpus totals row in term statistics. Real terms are never empty.
ALL_TERMS_SENTINEL = ""


@dataclass(frozen=True)
class TermMatrix:
    """A TF-IDF matrix with its vocabulary.

    :ivar rows: the document columns, plus the array columns added by :func:`vectorize`.
    :ivar vocabulary: ``term_id, term, corpus_count, doc_freq, idf``.
    :ivar analysed: the document count before filtering out short documents.
    """

    rows: DataFrame
    vocabulary: DataFrame
    analysed: int

    def titles(self) -> DataFrame:
        """Return the ``doc_id, title`` lookup table."""
        return self.rows.select("doc_id", "title")

    def cells(self, *columns: str) -> DataFrame:
        """Return the matrix in long format: the given columns, then ``term_id, term, tf, weight``."""
        return with_term_names(cells(self.rows, *columns), self.vocabulary).select(
            *columns, "term_id", "term", "tf", "weight"
        )


def idf(num_docs: Column, doc_freq: Column) -> Column:
    """Compute the smoothed inverse document frequency, ``ln((num_docs + 1) / (doc_freq + 1))``."""
    return F.log((num_docs + 1) / (doc_freq + 1))


def filter_by_min_terms(bags: DataFrame, min_terms: int = MIN_TERMS) -> DataFrame:
    """Keep documents with at least ``min_terms`` term occurrences."""
    return bags.filter(col("length") >= min_terms)


def explode_term_counts(bags: DataFrame, *columns: str) -> DataFrame:
    """Return one ``term, tf`` row per bag entry, plus one :data:`ALL_TERMS_SENTINEL` row per document."""
    total_entry = struct(
        lit(ALL_TERMS_SENTINEL).alias("term"), col("length").alias("tf")
    )
    return bags.select(*columns, inline(concat("bag", array(total_entry))))


def term_statistics(bags: DataFrame) -> DataFrame:
    """Return ``term, corpus_count, doc_freq`` for every term, including :data:`ALL_TERMS_SENTINEL`.

    The statistics are additive across disjoint sets of documents, so incremental jobs can also use them.
    """
    return (
        explode_term_counts(bags)
        .groupBy("term")
        .agg(F.sum("tf").alias("corpus_count"), F.count("*").alias("doc_freq"))
    )


def select_top_vocabulary(
    statistics: DataFrame, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Select the ``size`` most frequent terms and add ``term_id`` and ``idf``. Ties are broken by code point.

    Rows are numbered after the top-k limit, so the window contains at most ``size + 1`` rows.
    The totals row sorts first and provides the document count for the IDF.
    """
    if size < 1:
        raise ValueError("the vocabulary size must be at least 1")
    order = [desc("corpus_count"), "term"]
    window = Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        statistics.orderBy(*order)
        .limit(size + 1)
        .select(
            (row_number().over(window) - 2).alias("term_id"),
            "*",
            idf(first("doc_freq").over(window), col("doc_freq")).alias("idf"),
        )
        .filter(col("term_id") >= 0)
    )


def build_full_vocabulary(statistics: DataFrame) -> DataFrame:
    """Build a vocabulary like :func:`select_top_vocabulary` with no size limit, assigning term IDs in parallel."""
    statistics = checkpoint(statistics)
    is_total = col("term") == ALL_TERMS_SENTINEL
    num_docs = statistics.filter(is_total).agg(F.sum("doc_freq")).first()[0] or 0
    with_sort_key = statistics.filter(~is_total).withColumn(
        "order", struct(-col("corpus_count"), "term")
    )
    numbered = number_rows(with_sort_key, "order", "term_id").select(
        col("term_id").cast("int"), *statistics.columns
    )
    return numbered.withColumn("idf", idf(lit(num_docs), col("doc_freq")))


def vectorize(
    bags: DataFrame, vocabulary: DataFrame, key: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Replace each ``bag`` with ascending ``term_ids`` and their ``counts`` and TF-IDF ``weights``.

    Out-of-vocabulary terms are dropped, so the arrays may be empty. No shuffle is needed unless the
    vocabulary is too large to broadcast.
    """
    vocabulary = vocabulary.select("term", "term_id", "idf")
    if measure_size(vocabulary).bytes <= get_worker_broadcast_limit(bags.sparkSession):
        return lookup.vectorize_bags(bags, vocabulary.toArrow())
    passthrough_cols = [name for name in bags.columns if name not in (*key, "bag")]
    entries = bags.select(
        *key, *passthrough_cols, posexplode_outer("bag").alias("position", "entry")
    )
    first_entry_cols = [
        when(coalesce("position", lit(0)) == 0, col(name)).alias(name)
        for name in passthrough_cols
    ]
    joined = lookup_join(
        entries.select(*key, *first_entry_cols, "entry.*"),
        vocabulary,
        "term",
        "left",
        costly=True,
    )
    cell = when(
        col("term_id").isNotNull(),
        struct("term_id", "tf", (col("tf") * col("idf")).alias("weight")),
    )
    array_cols = {
        "term_ids": col("cells.term_id"),
        "counts": col("cells.tf"),
        "weights": col("cells.weight"),
    }
    return (
        joined.groupBy(*key)
        .agg(
            *[first(name, ignorenulls=True).alias(name) for name in passthrough_cols],
            sort_array(collect_list(cell)).alias("cells"),
        )
        .withColumns(array_cols)
        .drop("cells")
    )


def known_count() -> Column:
    """Count the occurrences of vocabulary terms in a row produced by :func:`vectorize`."""
    return aggregate("counts", lit(0).cast("bigint"), lambda acc, count: acc + count)


def fit_tfidf_matrix(
    bags: DataFrame,
    size: int | None = VOCABULARY_SIZE,
    key: Sequence[str] = DOC_KEY,
    min_terms: int = MIN_TERMS,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> TermMatrix:
    """Build a vocabulary and compute each document's TF-IDF weights. The text is analysed only once.

    :param size: the number of terms to keep, or None for all.
    :param store: writes the rows and returns a DataFrame that reads them back. This is their only write.
    """
    with small_batches(bags.sparkSession), cached(bags):
        filtered_bags = filter_by_min_terms(bags, min_terms)
        statistics = term_statistics(filtered_bags)
        vocabulary = checkpoint(
            build_full_vocabulary(statistics)
            if size is None
            else select_top_vocabulary(statistics, size)
        )
        num_docs = bags.count()
        log.info("analysed %d documents", num_docs)
        return TermMatrix(
            store(vectorize(filtered_bags, vocabulary, key)), vocabulary, num_docs
        )


def cells(rows: DataFrame, *columns: str) -> DataFrame:
    """Explode matrix rows into one ``term_id, tf, weight`` row per stored entry."""
    entries = arrays_zip("term_ids", "counts", "weights")
    return rows.select(*columns, inline(entries).alias("term_id", "tf", "weight"))


def with_term_names(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add the ``term`` for each ``term_id``."""
    return lookup_join(df, vocabulary.select("term_id", "term"), "term_id")
