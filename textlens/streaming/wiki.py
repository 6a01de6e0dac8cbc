"""Streaming jobs for wiki page revisions (``edit_id, page_xml`` rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct
from pyspark.sql.streaming import StreamingQuery

from textlens.functions.wikitext import to_plain_text
from textlens.operators import search, wiki
from textlens.operators.analysis import Analyzer
from textlens.operators.lsa import ConceptModel
from textlens.operators.matching import Ranking, top_matches
from textlens.pieces import small_batches
from textlens.plans.page_table import PageTable
from textlens.runtime import checkpoint
from textlens.sources.store import Commit, Store
from textlens.streaming.delivery import commit_batches


def merge_edit_stream(
    edits: DataFrame, table: PageTable, every: str | None = None
) -> StreamingQuery:
    """Merge an edit stream into a page table and record every revision ID in the ``revisions`` table.

    The merge keeps the latest revision regardless of arrival order, so the query is stateless.
    """

    def write_batch(parsed_pages: DataFrame, commit: Commit) -> None:
        table.merge_into(commit, parsed_pages)
        commit.append(
            "revisions",
            parsed_pages.filter(~col("corrupt"))
            .select("page_id", "revision_id")
            .distinct(),
        )

    return commit_batches(
        wiki.parse_pages(edits.select("edit_id", "page_xml")),
        table.store,
        write_batch,
        every,
    )


def get_pages_with_revision_counts(table: PageTable) -> DataFrame:
    """Return the pages ingested by :func:`merge_edit_stream`, each with its count of distinct ``revisions``."""
    counts = (
        table.store.read("revisions")
        .groupBy("page_id")
        .agg(count_distinct("revision_id").alias("revisions"))
    )
    return table.pages().join(counts, "page_id")


def match_standing_queries(
    edits: DataFrame,
    queries: DataFrame,
    key: str,
    model: ConceptModel,
    analyzer: Analyzer,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ten highest-scoring article revisions for each query's ``terms`` in the ``matches`` table.

    A revision that drops out of the top ten can never re-enter it, so only those ten need to be stored.
    """
    query_vectors = checkpoint(search.concept_queries(model, queries, key))
    ranking = Ranking("edit_id")

    def write_batch(batch: DataFrame, commit: Commit) -> None:
        revisions = wiki.parse_pages(batch.distinct()).filter(
            wiki.verdict() == wiki.ARTICLE
        )
        texts = revisions.select(
            "edit_id", "page_id", to_plain_text(col("wikitext")).alias("text")
        )
        # Checkpoint the texts and embeddings so that each task needs only one Python worker.
        embeddings = checkpoint(
            model.fold_in(analyzer.bags(checkpoint(texts), ["edit_id"]), ["edit_id"])
        )
        candidates = embeddings.select(
            "edit_id", "page_id", col("embedding").alias("vector")
        )
        matches = top_matches(query_vectors, candidates, ranking)
        if "matches" in store:
            combined_matches = (
                store.read("matches")
                .unionByName(matches)
                .drop("rank")
                .dropDuplicates([key, "edit_id"])
            )
            matches = ranking.best(combined_matches, [key])
        commit.replace(
            "matches", matches.select(key, "rank", "edit_id", "page_id", "score")
        )

    # A query's settings are fixed when it starts, so they still apply after this block exits.
    with small_batches(edits.sparkSession):
        return commit_batches(
            edits.select("edit_id", "page_xml"), store, write_batch, every
        )
