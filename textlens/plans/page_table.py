"""A persisted table of each wiki page's latest state, updated incrementally by merging new revisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, sha2, struct, to_json, when

from textlens.operators import tfidf, wiki
from textlens.operators.analysis import Analyzer
from textlens.runtime import checkpoint, short_lived
from textlens.sources.store import Commit, Store

_PAGES_TABLE = "pages"
_TERM_TOTALS_TABLE = "term_totals"
_PAGE_KEY = ["page_id"]
_ARTICLE_VALUE_COLUMNS = ("revision_id", "title", "text")


class PageTable:
    """A table of wiki pages stored at ``path``.

    Redirects and blanked pages are retained so that a late-arriving older revision cannot restore
    an article. A merge upserts only the changed pages, in a single commit.

    :param analyzer: if set, also maintain term statistics by analysing the articles changed in each merge.
    """

    def __init__(
        self, spark: SparkSession, path: str, analyzer: Analyzer | None = None
    ):
        self.store = Store(spark, path)
        self._analyzer = analyzer

    def load_dump(self, blocks: DataFrame) -> None:
        """Overwrite the table with a full load from a dump's page blocks."""
        with short_lived(self.store.spark), self.store.commit() as commit:
            self.load_into(commit, blocks)

    def load_into(self, commit: Commit, blocks: DataFrame) -> DataFrame:
        """Load a dump like :meth:`load_dump`, but within an existing commit. Returns the pages."""
        commit.properties["keeps_terms"] = self._analyzer is not None
        dump = wiki.parse_dump(blocks, keep_xml=True)
        commit.replace("quarantine", dump.quarantine)
        pages = commit.replace(_PAGES_TABLE, dump.pages, _PAGE_KEY)
        if self._analyzer:
            commit.replace(
                _TERM_TOTALS_TABLE,
                self._term_changes(pages.withColumn("sign", lit(1))),
                ["term"],
            )
        return pages

    def merge(self, edits: DataFrame) -> None:
        """Merge ``edit_id, page_xml`` rows. Idempotent, and independent of ordering and batching."""
        with short_lived(self.store.spark), self.store.commit() as commit:
            self.merge_into(
                commit,
                checkpoint(wiki.parse_pages(edits.select("edit_id", "page_xml"))),
            )

    def merge_into(self, commit: Commit, parsed_edits: DataFrame) -> DataFrame:
        """Merge parsed, materialized edits within an existing commit and return the changed pages. See :meth:`merge`."""
        if self.store.properties.get("keeps_terms", self._analyzer is not None) != (
            self._analyzer is not None
        ):
            raise ValueError(
                "a page table needs an analyzer for every merge or for none"
            )
        commit.properties["keeps_terms"] = self._analyzer is not None
        rejected = (
            parsed_edits.filter("corrupt").select("edit_id", "page_xml").distinct()
        )
        commit.upsert("edit_quarantine", rejected, ["edit_id"])
        candidates = wiki.get_latest_revisions(parsed_edits.filter(~col("corrupt")))
        changed_pages = commit.upsert(
            _PAGES_TABLE,
            wiki.build_page_states(self._newer_than_stored(candidates)),
            _PAGE_KEY,
        )
        if self._analyzer:
            signed_pages = changed_pages.withColumn("sign", lit(1))
            if _PAGES_TABLE in self.store:
                replaced_pages = self.store.lookup(_PAGES_TABLE, changed_pages)
                signed_pages = signed_pages.unionByName(
                    replaced_pages.withColumn("sign", lit(-1))
                )
            aggregations = {"corpus_count": "sum", "doc_freq": "sum"}
            commit.upsert(
                _TERM_TOTALS_TABLE,
                self._term_changes(signed_pages),
                ["term"],
                aggregations,
            )
        return changed_pages

    def pages(self) -> DataFrame:
        """Return a snapshot of ``page_id, revision_id, title, verdict, text``, unaffected by later merges."""
        return self.store.read(_PAGES_TABLE).drop("page_xml", "xml_hash")

    def articles(self) -> DataFrame:
        """Return a snapshot of the current articles as ``doc_id, revision_id, title, text``."""
        return wiki.select_articles(self.pages())

    def term_statistics(self) -> DataFrame:
        """Return ``term, corpus_count, doc_freq, idf`` over the current articles with at least two terms."""
        totals = self.store.read(_TERM_TOTALS_TABLE)
        is_total = col("term") == tfidf.ALL_TERMS_SENTINEL
        document_count = totals.filter(is_total).agg(F.sum("doc_freq")).scalar()
        active_terms = totals.filter(~is_total & (col("doc_freq") > 0))
        return active_terms.withColumn(
            "idf", tfidf.idf(document_count, col("doc_freq"))
        )

    def _newer_than_stored(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that are new or supersede the stored revision.

        Ids and hashes resolve almost every comparison, so the stored XML is read only to break ties.
        """
        if _PAGES_TABLE not in self.store:
            return candidates
        revision = col("revision_id")
        stored_revision = col("stored_revision")
        stored = self.store.lookup(_PAGES_TABLE, candidates).select(
            "page_id", revision.alias("stored_revision"), "xml_hash"
        )
        joined = checkpoint(candidates.join(stored, "page_id", "left"))
        newer = joined.filter(stored_revision.isNull() | (revision > stored_revision))
        conflicts = joined.filter(
            (revision == stored_revision) & (md5("page_xml") != col("xml_hash"))
        )
        if conflicts.isEmpty():
            return newer
        xml = col("page_xml")
        stored_xml = self.store.lookup(_PAGES_TABLE, conflicts).select(
            "page_id", xml.alias("stored_xml")
        )
        tiebreak_updates = conflicts.join(stored_xml, "page_id").filter(
            xml > col("stored_xml")
        )
        return newer.unionByName(tiebreak_updates.drop("stored_xml"))

    def _term_changes(self, signed_pages: DataFrame) -> DataFrame:
        """Compute term statistic deltas, adding articles with ``sign`` 1 and subtracting those with ``sign`` -1."""
        articles = signed_pages.filter(col("verdict") == wiki.ARTICLE).select(
            "page_id", "sign", "text"
        )
        bags = tfidf.filter_by_min_terms(
            self._analyzer.bags(articles, ["page_id", "sign"])
        )
        return (
            tfidf.explode_term_counts(bags, "sign")
            .groupBy("term")
            .agg(
                F.sum(col("sign") * col("tf")).alias("corpus_count"),
                F.sum("sign").alias("doc_freq"),
            )
        )


def article_hash() -> Column:
    """Hash an article's revision, title and text for change detection."""
    return sha2(to_json(struct(*_ARTICLE_VALUE_COLUMNS)), 256)


def diff_articles(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return every article in either snapshot with its ``outcome`` and new values, which are null if deleted."""
    digest = article_hash()
    outcome = (
        when(col("old_digest").isNull(), "inserted")
        .when(col("revision_id").isNull(), "deleted")
        .when(digest != col("old_digest"), "updated")
        .otherwise("unchanged")
    )
    old = before.select("doc_id", digest.alias("old_digest"))
    return after.join(old, "doc_id", "full").select(
        "doc_id", outcome.alias("outcome"), *_ARTICLE_VALUE_COLUMNS
    )


def diff_term_statistics(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of term statistics, returning ``term, old_doc_freq, doc_freq, corpus_count, idf``."""
    old = before.select("term", col("doc_freq").alias("old_doc_freq"))
    count_columns = ["old_doc_freq", "doc_freq", "corpus_count"]
    return (
        old.join(after, "term", "full")
        .fillna(0, count_columns)
        .select("term", *count_columns, "idf")
    )
