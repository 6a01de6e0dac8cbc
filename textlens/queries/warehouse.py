"""Shared query inputs, built from a folder of tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from textlens.operators import rating, reviews, search, tfidf
from textlens.operators.analysis import Analyzer
from textlens.operators.lsa import ConceptModel
from textlens.operators.postings import KeywordIndex
from textlens.operators.rating import RatingModel
from textlens.operators.segmentation import Segmenter
from textlens.plans.serving import build_model_indexes
from textlens.runtime import checkpoint, make_scratch_folder, repartition_small_scan
from textlens.sources.lines import write_lines
from textlens.sources.store import Store
from textlens.sources.tables import read_table
from textlens.sources.wiki_dump import page_blocks, write_dump_files
from textlens.streaming.feeds import ParquetFeed


class QueryContext:
    """Per-query access to the tables in ``folder``. Derived inputs are built lazily.

    For jobs that read files or streams, tables are exported to a new scratch folder in shared
    storage. Job output is written to the same folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def _scratch(self) -> str:
        return make_scratch_folder(self.spark, "query")

    def output(self, name: str) -> str:
        """Return the output path for ``name`` in this query's scratch folder, which starts empty."""
        return f"{self._scratch}/{name}"

    def store(self, name: str) -> Store:
        return Store(self.spark, self.output(name))

    def feed(self, name: str, order_by: str = "received_at") -> ParquetFeed:
        return ParquetFeed.replay(
            self.table(name), order_by, self.output(f"{name}_feed")
        )

    @cached_property
    def dump_files(self) -> str:
        write_dump_files(self.table("wiki_dump"), self.output("dump"))
        return self.output("dump")

    @cached_property
    def review_files(self) -> str:
        write_lines(self.table("review_lines"), "line", self.output("review_files"))
        return self.output("review_files")

    @cached_property
    def stop_word_file(self) -> str:
        write_lines(self.table("stop_words"), "word", self.output("stop_words"))
        return self.output("stop_words")

    @cached_property
    def page_blocks(self) -> DataFrame:
        return page_blocks(repartition_small_scan(self.table("wiki_dump")))

    @cached_property
    def lexicon(self) -> DataFrame:
        return self.table("lemma_forms")

    @cached_property
    def analyzer(self) -> Analyzer:
        return Analyzer(self.lexicon, self.table("stop_words"))

    def corpus(self, *columns: str) -> DataFrame:
        """Read ``doc_id``, the given columns and ``text`` from the corpus."""
        return repartition_small_scan(
            self.table("corpus_docs").select("doc_id", *columns, "text")
        )

    def bags(self, *columns: str) -> DataFrame:
        return self.analyzer.bags(self.corpus(*columns))

    @cached_property
    def vocabulary(self) -> DataFrame:
        """The corpus vocabulary, for queries that do not need the TF-IDF matrix."""
        return checkpoint(
            tfidf.select_top_vocabulary(
                tfidf.term_statistics(tfidf.filter_by_min_terms(self.bags()))
            )
        )

    @cached_property
    def matrix(self) -> tfidf.TermMatrix:
        return tfidf.fit_tfidf_matrix(self.bags("title"))

    @cached_property
    def concept_model(self) -> ConceptModel:
        return ConceptModel.fit(self.matrix)

    @cached_property
    def saved_concept_model(self) -> ConceptModel:
        self.concept_model.save(self.output("concept_model"))
        return ConceptModel.load(self.spark, self.output("concept_model"))

    def indexed_concept_model(self, *spaces: str) -> ConceptModel:
        """Save the concept model and return it with indexes for ``spaces``, tuned on the logged requests."""
        self.concept_model.save(self.output("indexed_model"))
        tuning_requests = self.requests(search.DOCS_FOR_QUERY)
        return build_model_indexes(
            self.spark,
            self.output("indexed_model"),
            tuning_requests,
            "request_id",
            spaces,
        )

    @cached_property
    def keyword_index(self) -> KeywordIndex:
        return KeywordIndex.build(self.matrix, self.output("keyword_index"))

    def probes(self, kind: str) -> DataFrame:
        return search.filter_by_kind(self.table("saved_probes"), kind)

    def requests(self, *kinds: str) -> DataFrame:
        return search.filter_by_kind(self.table("search_log"), *kinds)

    @cached_property
    def segmenter(self) -> Segmenter:
        return Segmenter(self.table("han_words"))

    @cached_property
    def labelled_reviews(self) -> DataFrame:
        return reviews.labelled_reviews(self.table("review_lines"))

    @cached_property
    def posts(self) -> DataFrame:
        return reviews.deduplicate_posts(self.table("unrated_reviews"))

    @cached_property
    def review_features(self) -> DataFrame:
        return checkpoint(rating.featurize(self.labelled_reviews, self.segmenter))

    @cached_property
    def review_statistics(self) -> DataFrame:
        return checkpoint(rating.rating_statistics(self.review_features))

    @cached_property
    def rating_model(self) -> RatingModel:
        return RatingModel.fit(self.review_statistics, self.segmenter)

    @cached_property
    def saved_rating_model(self) -> RatingModel:
        self.rating_model.save(self.output("rating_model"))
        return RatingModel.load(self.spark, self.output("rating_model"))
