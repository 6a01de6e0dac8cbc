"""A persisted inverted index of a TF-IDF matrix, for keyword search.

Documents are hashed into *segments* of bounded size, with one posting list per term and segment, so even a term
that occurs in every document produces no oversized row. Posting lists are partitioned by term, and a search reads
only those of its query terms. Each segment's lists are cogrouped with a batch of queries, and the task emits only
the top documents per query, so the full set of matching query-document pairs is never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from textlens.operators import tfidf
from textlens.operators.joins import lookup_join
from textlens.operators.max_score import BLOCK_POSTINGS, PostingList, best_documents
from textlens.operators.ranking import TOP_N, by_score, top_n
from textlens.pieces import release_memory
from textlens.runtime import checkpoint
from textlens.sources.index_folder import IndexFolder, isin_pushdown

SEGMENT_POSTINGS = 4_000_000
QUERIES_PER_BATCH = 65_536

_LEAST_DRAWERS, _MOST_DRAWERS = 8, 1_024
# Maximum number of terms to push down as a scan filter. More would touch every partition anyway.
_MAX_FILTER_TERMS = 20_000
# Keep batches small: queries and their hits use far more memory as Python objects.
_QUERY_BATCH_SIZE = 1_024
_HITS_SCHEMA = "query bigint, doc_id bigint, matched int, score double"


class KeywordIndex:
    """An inverted index stored at ``path``.

    :ivar vocabulary: ``term_id, term, idf``, plus each term's top weights as ``leading_weights``.
    :ivar postings_scored: an accumulator counting the postings scored across all searches.
    """

    def __init__(self, spark: SparkSession, path: str):
        folder = IndexFolder.open(spark, path)
        self.vocabulary = folder.read("vocabulary")
        self.postings_scored = spark.sparkContext.accumulator(0)
        self._lists = folder.read("lists")
        self._segments = folder.settings["segments"]
        self._drawers = folder.settings["drawers"]

    @classmethod
    def build(
        cls,
        matrix: tfidf.TermMatrix,
        path: str,
        segment_postings: int = SEGMENT_POSTINGS,
    ) -> KeywordIndex:
        """Build the index of a matrix in a new folder. The matrix entries are shuffled once."""
        spark = matrix.rows.sparkSession
        segments = max(
            1,
            math.ceil(
                (matrix.rows.agg(F.sum(size("term_ids"))).first()[0] or 0)
                / segment_postings
            ),
        )
        num_buckets = min(max(segments, _LEAST_DRAWERS), _MOST_DRAWERS)
        with IndexFolder.create(spark, path) as folder:
            folder.settings.update(segments=segments, drawers=num_buckets)
            posting_lists = folder.write(
                "lists",
                _build_posting_lists(matrix.rows, segments, num_buckets),
                "drawer",
            )
            terms = matrix.vocabulary.select("term_id", "term", "idf")
            folder.write(
                "vocabulary", terms.join(_top_weights(posting_lists), "term_id", "left")
            )
        return cls(spark, path)

    def best_documents(self, queries: DataFrame, key: str, n: int = TOP_N) -> DataFrame:
        """Return ``key, rank, doc_id, matched, score`` for ``term_ids, weights`` queries. Duplicates run only once."""
        query_cols = ["term_ids", "weights"]
        queries = checkpoint(
            queries.select(key, *query_cols).filter(size("term_ids") > 0)
        )
        deduped = checkpoint(
            queries.select(query_cols)
            .distinct()
            .withColumn("query", monotonically_increasing_id())
        )
        top_hits = top_n(
            self._hits_by_segment(deduped, n),
            ["query"],
            [by_score("score"), desc("doc_id")],
            n,
        )
        query_ids = lookup_join(queries, deduped, query_cols).select(key, "query")
        return lookup_join(query_ids, checkpoint(top_hits), "query").select(
            key, "rank", "doc_id", "matched", "score"
        )

    def lists_of(self, terms: DataFrame) -> DataFrame:
        """Join ``terms`` to their posting lists on ``term_id``."""
        lists = self._lists
        filter_terms = (
            terms.select("term_id").distinct().limit(_MAX_FILTER_TERMS + 1).toArrow()
        )
        if len(filter_terms) <= _MAX_FILTER_TERMS:
            term_ids = filter_terms["term_id"].to_numpy()
            lists = lists.filter(
                isin_pushdown("drawer", term_ids % self._drawers)
                & isin_pushdown("term_id", term_ids)
            )
        return lookup_join(lists.drop("drawer"), terms, "term_id")

    def _hits_by_segment(self, queries: DataFrame, n: int) -> DataFrame:
        postings_scored = self.postings_scored

        def search_batch(
            batch: pa.RecordBatch, lists: dict[int, PostingList]
        ) -> pa.Table:
            results = []
            for query in batch.to_pylist():
                terms = zip(query["weights"], map(lists.get, query["term_ids"]))
                results.append(
                    best_documents(
                        [(weight, plist) for weight, plist in terms if plist],
                        n,
                        query["floor"],
                    )
                )
            *columns, counts = zip(*results)
            postings_scored.add(sum(counts))
            query_ids = (
                batch["query"]
                .to_numpy()
                .repeat([len(hits.doc_ids) for hits in results])
            )
            return pa.table(
                [query_ids, *map(np.concatenate, columns)],
                ["query", "doc_id", "matched", "score"],
            )

        def search(query_table: pa.Table, segment: pa.Table) -> pa.Table:
            release_memory()
            lists = _posting_lists_by_term(segment)
            return pa.concat_tables(
                search_batch(batch, lists)
                for batch in query_table.to_batches(_QUERY_BATCH_SIZE)
            )

        num_batches = max(1, math.ceil(queries.count() / QUERIES_PER_BATCH))
        batched = queries.withColumn("batch", pmod(xxhash64("query"), lit(num_batches)))
        entries = inline(arrays_zip("term_ids", "weights")).alias("term_id", "weight")
        nth_weights = self.vocabulary.select(
            "term_id", get("leading_weights", n - 1).alias("nth_weight")
        )
        terms = checkpoint(
            lookup_join(
                batched.select("query", "batch", entries), nth_weights, "term_id"
            )
        )
        # The n-th best score from any single term is a lower bound, so every segment can prune documents below it.
        cutoffs = terms.groupBy("query").agg(
            zeroifnull(F.max(col("weight") * col("nth_weight"))).alias("floor")
        )

        all_segments = explode(sequence(lit(0), lit(self._segments - 1)))
        grouped = (
            batched.join(cutoffs, "query")
            .withColumn("segment", all_segments)
            .groupBy("batch", "segment")
        )
        lookups = terms.select(col("batch").alias("wanted_by"), "term_id").distinct()
        return grouped.cogroup(
            self.lists_of(lookups).groupBy("wanted_by", "segment")
        ).applyInArrow(search, _HITS_SCHEMA)


def _build_posting_lists(rows: DataFrame, segments: int, drawers: int) -> DataFrame:
    """Build one row per term and segment. Each term bucket (``drawer``) and segment range (``run``) is one file."""
    segment = pmod(xxhash64("doc_id"), lit(segments)).cast("int")
    bucketed = tfidf.cells(rows, "doc_id").select(
        (col("term_id") % drawers).alias("drawer"),
        floor(segment / drawers).alias("run"),
        "term_id",
        segment.alias("segment"),
        struct(col("doc_id").cast("bigint").alias("doc_id"), "weight").alias("posting"),
    )
    grouped = bucketed.repartition("drawer", "run").groupBy(
        "drawer", "run", "term_id", "segment"
    )
    postings = sort_array(collect_list("posting"))
    lists = grouped.agg(
        postings["doc_id"].alias("doc_ids"), postings["weight"].alias("weights")
    ).drop("run")
    block_starts = sequence(lit(1), size("weights"), lit(BLOCK_POSTINGS))
    maxima = transform(
        block_starts, lambda start: array_max(F.slice("weights", start, BLOCK_POSTINGS))
    )
    return lists.withColumn("block_maxima", maxima).sortWithinPartitions(
        "drawer", "term_id"
    )


def _top_weights(lists: DataFrame) -> DataFrame:
    """Return each term's top weights in descending order."""
    weights = lists.select(
        "term_id",
        explode(F.slice(sort_array("weights", asc=False), 1, TOP_N)).alias("weight"),
    )
    ranked = top_n(weights, ["term_id"], [desc("weight")], TOP_N)
    return ranked.groupBy("term_id").agg(
        sort_array(collect_list("weight"), asc=False).alias("leading_weights")
    )


def _posting_lists_by_term(segment: pa.Table) -> dict[int, PostingList]:
    """Map each term id to its posting list, as zero-copy views of the Arrow table."""

    def iter_arrays(name: str) -> Iterator[np.ndarray]:
        for chunk in filter(len, segment[name].chunks):
            yield from np.split(
                chunk.flatten().to_numpy(),
                np.cumsum(chunk.value_lengths().to_numpy())[:-1],
            )

    rows = zip(
        segment["term_id"].to_pylist(),
        *map(iter_arrays, ("doc_ids", "weights", "block_maxima")),
    )
    return {
        term: PostingList(doc_ids, weights, maxima, maxima.max())
        for term, doc_ids, weights, maxima in rows
    }
