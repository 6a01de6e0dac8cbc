"""A persisted concept model for a wiki, updated incrementally as pages are added, edited and deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from textlens.operators import tfidf, wiki
from textlens.operators.analysis import DOC_KEY, Analyzer
from textlens.operators.lsa import CONCEPTS, ConceptModel
from textlens.plans.page_table import PageTable, article_hash
from textlens.runtime import checkpoint, short_lived
from textlens.sources.store import DELETED_COLUMN

_DOCUMENTS_TABLE = "documents"
_FITTED_ARTICLES_TABLE = "fitted_articles"


class SearchIndex:
    """A page table and a concept model in a single store, which ``answer_requests`` can serve from.

    The vocabulary, IDF weights and concepts are fitted once, on a dump. Articles that change afterwards are
    projected into the same concept space (LSA fold-in) and committed together with their pages. The model's
    documents also include ``revision_id`` and ``folded``, which flags those added or changed since fitting.
    """

    def __init__(self, spark: SparkSession, path: str, analyzer: Analyzer):
        self._pages = PageTable(spark, path)
        self._analyzer = analyzer
        self._space: ConceptModel | None = None
        self.store = self._pages.store

    def build(
        self,
        blocks: DataFrame,
        vocabulary_size: int = tfidf.VOCABULARY_SIZE,
        k: int = CONCEPTS,
    ) -> None:
        """Fully rebuild the index from a dump's page blocks."""
        with short_lived(self.store.spark), self.store.commit() as commit:
            articles = wiki.select_articles(self._pages.load_into(commit, blocks))
            commit.replace(
                _FITTED_ARTICLES_TABLE,
                articles.select("doc_id", article_hash().alias("fitted")),
                DOC_KEY,
            )
            model = ConceptModel.fit(
                tfidf.fit_tfidf_matrix(self._analyzer.bags(articles), vocabulary_size),
                k,
            )
            model.write_space(commit)
            flags = {"folded": lit(False), DELETED_COLUMN: lit(False)}
            commit.replace(
                _DOCUMENTS_TABLE, model.documents.withColumns(flags), DOC_KEY
            )
        self._space = None

    def refresh(self, edits: DataFrame) -> None:
        """Merge ``edit_id, page_xml`` rows. Idempotent, and independent of ordering and batching.

        Only changed articles are analysed. A page is deleted from the model when it is no longer an
        article or has fewer than two terms.
        """
        model = self._space = self._space or self.model()
        with short_lived(self.store.spark), self.store.commit() as commit:
            changed_pages = self._pages.merge_into(
                commit,
                checkpoint(wiki.parse_pages(edits.select("edit_id", "page_xml"))),
            )
            texts = changed_pages.select(
                col("page_id").alias("doc_id"), "revision_id", "title", "text"
            )
            joined = texts.join(
                self.store.lookup(_FITTED_ARTICLES_TABLE, texts), "doc_id", "left"
            )
            bags = self._analyzer.bags(
                joined.withColumn("folded", ~article_hash().eqNullSafe(col("fitted")))
            )
            vectorized = tfidf.vectorize(bags, model.vocabulary).withColumn(
                DELETED_COLUMN, col("length") < tfidf.MIN_TERMS
            )
            commit.upsert(
                _DOCUMENTS_TABLE,
                model.basis.project(
                    vectorized.drop("fitted", "counts", "length"), DOC_KEY
                ),
                DOC_KEY,
            )

    def model(self) -> ConceptModel:
        """Load the model as of the latest commit."""
        return ConceptModel.load(self.store.spark, self.store.path)
