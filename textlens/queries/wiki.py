"""Queries on a wiki dump and its feed of subsequent edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textlens.functions.wikitext import to_plain_text
from textlens.operators import wiki
from textlens.operators.lsa import ConceptModel
from textlens.pieces import small_batches
from textlens.plans import corpus as corpus_jobs
from textlens.plans import page_table
from textlens.plans import wiki as wiki_jobs
from textlens.plans.search_index import SearchIndex
from textlens.queries.warehouse import QueryContext
from textlens.runtime import materialize
from textlens.sources.wiki_dump import read_page_blocks


def scan_wiki_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read all page blocks from the XML dump files."""
    return read_page_blocks(spark, QueryContext(spark, folder).dump_files)


def parse_wiki_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each page block into typed columns, flagging malformed blocks."""
    return wiki.parse_pages(QueryContext(spark, folder).page_blocks).drop("page_xml")


def filter_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Label each valid page as an article or with the reason for its exclusion."""
    pages = wiki.parse_valid_pages(QueryContext(spark, folder).page_blocks)
    return pages.select(
        "page_id", "revision_id", "title", wiki.verdict().alias("verdict")
    )


def wiki_plain_text(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the markup of each valid page to plain text."""
    pages = wiki.parse_valid_pages(QueryContext(spark, folder).page_blocks)
    return pages.select(
        "page_id", "revision_id", "title", to_plain_text(col("wikitext")).alias("text")
    )


def dump_intake_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report page ingestion outcomes for each dump file."""
    return wiki.build_ingestion_report(QueryContext(spark, folder).page_blocks)


def wiki_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract plain-text articles from the dump files and return the stored table."""
    ctx = QueryContext(spark, folder)
    return wiki_jobs.extract_articles(spark, ctx.dump_files, ctx.output("articles"))


def wiki_article_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each article's terms from the dump files and return the stored table."""
    ctx = QueryContext(spark, folder)
    return wiki_jobs.extract_terms(
        spark, ctx.dump_files, ctx.output("terms"), ctx.stop_word_file, ctx.lexicon
    )


def wiki_tfidf_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the document-term matrix from the dump files, and return its cells."""
    ctx = QueryContext(spark, folder)
    matrix = wiki_jobs.build_matrix(
        spark, ctx.dump_files, ctx.output("matrix"), ctx.stop_word_file, ctx.lexicon
    )
    return matrix.cells("doc_id", "title").select(
        "doc_id", "term_id", "title", "term", "tf", "weight"
    )


def wiki_lsa_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten concepts of the saved wiki model, each with its top ten terms and articles."""
    return _build_wiki_model(QueryContext(spark, folder)).report()


def wiki_concept_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return a human-readable summary of each top wiki concept: one line of terms and one of titles."""
    return _build_wiki_model(QueryContext(spark, folder)).summary()


def wiki_lsa_search(spark: SparkSession, folder: str) -> DataFrame:
    """Run saved probes of all four kinds against the saved wiki model."""
    ctx = QueryContext(spark, folder)
    _build_wiki_model(ctx)
    probes = ctx.table("saved_probes")
    return corpus_jobs.answer_requests(
        ctx.output("model"), probes, "probe_id", ctx.output("answers")
    )


def fold_in_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Project wiki articles into the corpus's saved concept space and report the fit for each."""
    ctx = QueryContext(spark, folder)
    bags = ctx.analyzer.bags(wiki.articles(ctx.page_blocks).select("doc_id", "text"))
    # Articles are long, so materialize eagerly while the small batch size still applies.
    with small_batches(spark):
        return materialize(ctx.saved_concept_model.fold_in(bags))


def upsert_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each batch of edits into the stored dump and return a per-article diff."""
    ctx = QueryContext(spark, folder)
    table = page_table.PageTable(spark, ctx.output("pages"))
    table.load_dump(ctx.page_blocks)
    initial_articles = table.articles()
    for edits in ctx.feed("page_edits").batches():
        table.merge(edits)
    return page_table.diff_articles(initial_articles, table.articles())


def refresh_term_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update term statistics from the changed articles and return the old and new values."""
    ctx = QueryContext(spark, folder)
    table = page_table.PageTable(spark, ctx.output("pages"), ctx.analyzer)
    table.load_dump(ctx.page_blocks)
    initial_stats = table.term_statistics()
    for edits in ctx.feed("page_edits").batches():
        table.merge(edits)
    return page_table.diff_term_statistics(initial_stats, table.term_statistics())


def refresh_wiki_index(spark: SparkSession, folder: str) -> DataFrame:
    """Fold each batch of edits into the saved wiki model and return its articles."""
    ctx = QueryContext(spark, folder)
    index = SearchIndex(spark, ctx.output("index"), ctx.analyzer)
    index.build(wiki_jobs.read_dump(spark, ctx.dump_files))
    for edits in ctx.feed("page_edits").batches():
        index.refresh(edits)
    return index.model().documents.select(
        "doc_id", "revision_id", "title", "folded", "embedding"
    )


def resolve_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return a table mapping each redirect to its final article or the reason it is unresolved."""
    ctx = QueryContext(spark, folder)
    return wiki_jobs.resolve_redirects(spark, ctx.dump_files, ctx.output("redirects"))


def concept_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the wiki model after the edits and match each concept to the most similar previous concept."""
    ctx = QueryContext(spark, folder)
    edits = ctx.table("page_edits")
    output_path = ctx.output("refit")
    return wiki_jobs.refit_after_edits(
        spark, ctx.dump_files, edits, output_path, ctx.stop_word_file, ctx.lexicon
    )


def _build_wiki_model(ctx: QueryContext) -> ConceptModel:
    output_path = ctx.output("model")
    return wiki_jobs.build_concept_model(
        ctx.spark, ctx.dump_files, output_path, ctx.stop_word_file, ctx.lexicon
    )
