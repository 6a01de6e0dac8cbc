"""Streams that fail twice, once before and once after a commit, must recover to match an uninterrupted run."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows
from tests.odd_tables import timestamp_for_day
from textlens import runtime
from textlens.operators import films
from textlens.operators.rating import RatingModel
from textlens.plans.page_table import PageTable
from textlens.queries import streams
from textlens.queries.warehouse import QueryContext
from textlens.sources import filesystem
from textlens.sources.store import Store
from textlens.streaming import corpus, reviews, wiki
from textlens.streaming.delivery import commit_batches, deduplicate_stream
from textlens.streaming.feeds import ParquetFeed


@pytest.fixture
def data(spark, tables, run):
    return QueryContext(spark, tables)


@pytest.fixture
def interrupted(spark, data, tmp_path, monkeypatch):
    """``interrupted(table_name, start_query)`` completes ``start_query(stream, store)`` with two injected failures."""

    def run_with_failures(table_name, start_query, order_col="received_at"):
        feed = ParquetFeed.replay(
            data.table(table_name), order_col, str(tmp_path / "feed"), batches=2
        )
        original_publish = filesystem.publish_text
        failure_points = ["before", "after"]

        def publish_or_fail(*args):
            failure_point = failure_points.pop() if failure_points else None
            if failure_point != "before":
                original_publish(*args)
            if failure_point:
                raise RuntimeError(f"stopped {failure_point} a commit")

        with monkeypatch.context() as patch:
            patch.setattr(filesystem, "publish_text", publish_or_fail)
            while failure_points:
                with pytest.raises(
                    StreamingQueryException, match="stopped .* a commit"
                ):
                    start_query(
                        feed.stream(), Store(spark, str(tmp_path / "out"))
                    ).awaitTermination()
            start_query(
                feed.stream(), Store(spark, str(tmp_path / "out"))
            ).awaitTermination()
        return Store(spark, str(tmp_path / "out"))

    return run_with_failures


def test_review_ingestion_recovers(run, interrupted):
    store = interrupted("review_lines", reviews.take_in_reviews)
    stored_rows = [
        list(row.values()) for row in store.read("reviews").toArrow().to_pylist()
    ]
    assert_same_rows(stored_rows, run(streams.stream_review_intake))
    quarantined = [row.line for row in store.read("quarantine").collect()]
    assert len(quarantined) == len(set(quarantined)) and {None, ""} <= set(quarantined)


def test_rating_model_training_recovers(spark, data, expected, interrupted):
    store = interrupted(
        "review_lines",
        lambda lines, store: reviews.train_continuously(lines, data.segmenter, store),
    )
    assert_same_rows(
        RatingModel.load(spark, store.path).as_table().collect(),
        expected.rating_model.table(),
    )


def test_post_classification_recovers(data, expected, interrupted):
    model = data.saved_rating_model
    store = interrupted(
        "unrated_reviews",
        lambda posts, store: reviews.classify_posts(posts, model, store),
    )
    predictions_df = store.read("predictions").select("post_id", "predicted")
    assert_same_rows(
        predictions_df.collect(),
        [(post.post_id, post.predicted) for post in expected.posts],
    )


def test_daily_film_aggregation_recovers(data, run, interrupted):
    model = data.saved_rating_model
    store = interrupted(
        "unrated_reviews",
        lambda posts, store: reviews.aggregate_daily_film_counts(posts, model, store),
    )
    assert_same_rows(
        films.daily_sentiment(store.read("film_days")).collect(),
        run(streams.stream_film_sentiment),
    )


def test_page_edit_merge_recovers(spark, run, interrupted):
    store = interrupted(
        "page_edits",
        lambda edits, store: wiki.merge_edit_stream(
            edits, PageTable(spark, store.path)
        ),
    )
    assert_same_rows(
        wiki.get_pages_with_revision_counts(PageTable(spark, store.path)).collect(),
        run(streams.stream_page_edits),
    )


def test_standing_query_matching_recovers(data, run, interrupted):
    inputs = (
        data.probes("docs_for_query"),
        "probe_id",
        data.saved_concept_model,
        data.analyzer,
    )
    store = interrupted(
        "page_edits",
        lambda edits, store: wiki.match_standing_queries(edits, *inputs, store),
    )
    assert_same_rows(store.read("matches").collect(), run(streams.stream_saved_queries))


def test_size_limited_vocabulary_adds_terms_in_later_batches(
    data, expected, interrupted
):
    analyzer = data.analyzer
    reference = expected.corpus
    store = interrupted(
        "corpus_docs",
        lambda docs, store: corpus.track_vocabulary(docs, analyzer, store, 50),
        "doc_id",
    )
    expected_rows = [
        (
            n,
            term,
            reference.corpus_count[term],
            reference.doc_freq[term],
            reference.idf[n],
        )
        for n, term in enumerate(reference.terms[:50])
    ]
    assert_same_rows(
        store.read("vocabulary").drop("first_added").collect(), expected_rows
    )


def test_similar_term_search_recovers(data, run, interrupted):
    model = data.saved_concept_model
    store = interrupted(
        "search_log",
        lambda requests, store: corpus.answer_similar_terms(requests, model, store),
    )
    assert_same_rows(store.read("answers").collect(), run(streams.stream_similar_terms))


def create_feed_stream(spark, folder, batches, schema):
    folder.mkdir()
    for batch_number, batch in enumerate(batches, start=1):
        pq.write_table(pa.table(batch), folder / f"{batch_number}.parquet")
        os.utime(folder / f"{batch_number}.parquet", (batch_number, batch_number))
    return ParquetFeed(spark, str(folder), schema, files_per_batch=1).stream()


def test_first_seen_is_earliest_timestamp_across_out_of_order_batches(spark, tmp_path):
    batches = [
        {"line": ["5 好看"], "received_at": [timestamp_for_day(day)]}
        for day in (5, 1, 3)
    ]
    store = Store(spark, str(tmp_path / "out"))
    lines_df = create_feed_stream(
        spark, tmp_path / "feed", batches, "line string, received_at timestamp"
    )
    reviews.take_in_reviews(lines_df, store).awaitTermination()
    assert store.read("reviews").toArrow()["first_seen"].to_pylist() == [
        timestamp_for_day(1)
    ]


def test_long_stream_compacts_parts_cleans_checkpoints_and_keeps_only_ids_in_state(
    spark, tmp_path
):
    batches = [{"id": [n, n, n // 2], "text": ["long " * 1_000] * 3} for n in range(30)]
    shared_folder = runtime.get_shared_folder(spark)
    store = Store(spark, str(tmp_path / "out"))
    names_before = filesystem.list_names(spark, shared_folder)
    deduplicated_df = deduplicate_stream(
        create_feed_stream(spark, tmp_path / "feed", batches, "id bigint, text string"),
        "id",
    )
    query = commit_batches(
        deduplicated_df,
        store,
        lambda batch_df, commit: commit.append("rows", runtime.checkpoint(batch_df)),
    )
    query.awaitTermination()

    assert sorted(row.id for row in store.read("rows").collect()) == list(range(30))
    assert len({os.path.dirname(path) for path in store.read("rows").inputFiles()}) <= 8
    # Spark's ContextCleaner may remove checkpoints from earlier tests at any time.
    assert set(filesystem.list_names(spark, shared_folder)) <= set(names_before)
    assert (
        "text"
        not in spark.read.format("statestore")
        .load(f"{store.path}/_stream")
        .schema.simpleString()
    )
