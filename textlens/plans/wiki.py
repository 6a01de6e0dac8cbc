"""Jobs that process the XML files of a wiki dump.

Each job commits its tables to the output folder atomically, together with a ``quarantine`` table of
the blocks that failed to parse. An interrupted job commits nothing and is safe to rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from textlens.operators import drift, redirects, wiki
from textlens.operators.analysis import Analyzer
from textlens.operators.lsa import CONCEPTS, ConceptModel
from textlens.operators.tfidf import VOCABULARY_SIZE, TermMatrix, fit_tfidf_matrix
from textlens.plans import corpus
from textlens.plans.inputs import load_analyzer, require_path
from textlens.plans.page_table import PageTable
from textlens.runtime import short_lived, run_concurrently
from textlens.sources.store import Commit, Store
from textlens.sources.wiki_dump import read_page_blocks

log = logging.getLogger(__name__)


def read_dump(spark: SparkSession, dump_path: str) -> DataFrame:
    """Validate that the dump path exists and read its page blocks."""
    return read_page_blocks(
        spark, require_path(spark, dump_path, "the dump's XML files")
    )


def extract_articles(spark: SparkSession, dump_path: str, output: str) -> DataFrame:
    """Write the ``articles`` table with columns ``doc_id, revision_id, title, text``."""
    blocks = read_dump(spark, dump_path)
    with Store(spark, output).commit() as commit:
        dump = wiki.parse_dump(blocks)
        articles, _ = run_concurrently(
            spark,
            lambda: commit.replace("articles", wiki.select_articles(dump.pages)),
            lambda: commit.replace("quarantine", dump.quarantine),
        )
    return articles


def extract_terms(
    spark: SparkSession,
    dump_path: str,
    output: str,
    stop_word_file: str | None = None,
    lexicon: DataFrame | None = None,
) -> DataFrame:
    """Write the ``article_terms`` table with columns ``doc_id, title, terms``."""
    with _analysis_job(spark, dump_path, output, stop_word_file, lexicon) as (
        articles,
        analyzer,
        commit,
    ):
        return commit.replace("article_terms", analyzer.terms(articles))


def build_matrix(
    spark: SparkSession,
    dump_path: str,
    output: str,
    stop_word_file: str | None = None,
    lexicon: DataFrame | None = None,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> TermMatrix:
    """Write the ``matrix``, ``vocabulary`` and ``titles`` tables."""
    with _analysis_job(spark, dump_path, output, stop_word_file, lexicon) as (
        articles,
        analyzer,
        commit,
    ):
        return corpus.store_matrix(analyzer.bags(articles), commit, vocabulary_size)


def build_concept_model(
    spark: SparkSession,
    dump_path: str,
    output: str,
    stop_word_file: str | None = None,
    lexicon: DataFrame | None = None,
    vocabulary_size: int = VOCABULARY_SIZE,
    k: int = CONCEPTS,
) -> ConceptModel:
    """Fit an LSA model on a dump, save it, and return the model reloaded from ``output``."""
    with _analysis_job(spark, dump_path, output, stop_word_file, lexicon) as (
        articles,
        analyzer,
        commit,
    ):
        model = ConceptModel.fit(
            fit_tfidf_matrix(analyzer.bags(articles), vocabulary_size), k
        )
        log.info("singular values: %s", model.sigmas)
        model.write(commit)
    return ConceptModel.load(spark, output)


def resolve_redirects(spark: SparkSession, dump_path: str, output: str) -> DataFrame:
    """Write each redirect's final target article or failure reason to ``redirects``, without rendering page text."""
    blocks = read_dump(spark, dump_path)
    with short_lived(spark), Store(spark, output).commit() as commit:
        dump = wiki.parse_dump(blocks, content=wiki.redirect_target)
        commit.replace("quarantine", dump.quarantine)
        return commit.replace("redirects", redirects.resolve_redirects(dump.pages))


def refit_after_edits(
    spark: SparkSession,
    dump_path: str,
    edits: DataFrame,
    output: str,
    stop_word_file: str | None = None,
    lexicon: DataFrame | None = None,
    vocabulary_size: int = VOCABULARY_SIZE,
    k: int = CONCEPTS,
) -> DataFrame:
    """Write the ``drift`` table, which compares the wiki's concepts before and after merging ``edits``.

    The two models are saved to the ``before`` and ``after`` subfolders, and the page table to ``pages``.
    """
    pages = PageTable(spark, f"{output}/pages")

    def fit_and_save(name: str) -> ConceptModel:
        with short_lived(spark):
            matrix = corpus.build_matrix(
                pages.articles(), stop_word_file, lexicon, vocabulary_size
            )
            ConceptModel.fit(matrix, k).save(f"{output}/{name}")
        return ConceptModel.load(spark, f"{output}/{name}")

    pages.load_dump(read_dump(spark, dump_path))
    model_before = fit_and_save("before")
    pages.merge(edits)
    model_after = fit_and_save("after")
    with Store(spark, output).commit() as commit:
        return commit.replace("drift", drift.concept_drift(model_before, model_after))


@contextmanager
def _analysis_job(
    spark: SparkSession,
    dump_path: str,
    output: str,
    stop_word_file: str | None,
    lexicon: DataFrame | None,
) -> Iterator[tuple[DataFrame, Analyzer, Commit]]:
    """Yield the parsed articles (``doc_id, title, text``), a concurrently loaded analyzer and the open commit."""
    blocks = read_dump(spark, dump_path)
    with Store(spark, output).commit() as commit:
        analyzer, dump = run_concurrently(
            spark,
            lambda: load_analyzer(spark, stop_word_file, lexicon),
            lambda: wiki.parse_dump(blocks),
        )
        yield wiki.select_articles(dump.pages).drop("revision_id"), analyzer, commit
        commit.replace("quarantine", dump.quarantine)
