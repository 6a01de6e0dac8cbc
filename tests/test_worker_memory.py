"""Tests for executor Python memory usage: the number of workers per task and the size of their Arrow batches."""

import re

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.frames import create_df
from tests.odd_tables import build_page_xml
from textlens import pieces
from textlens.functions import brackets
from textlens.operators import (
    analysis,
    lookup,
    matching,
    retrieval,
    search,
    sparse,
    tfidf,
)
from textlens.operators.lsa import ConceptModel
from textlens.queries.wiki import fold_in_articles
from textlens.runtime import cached, with_settings
from textlens.sources.store import Store
from textlens.sources.tables import SCHEMAS
from textlens.streaming.feeds import ParquetFeed
from textlens.streaming.wiki import match_standing_queries

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
PIECE_BYTES = 4_000

# Synthetic data. The last text contains only words that are too rare to be in the vocabulary.
WORDS = [f"w{first}{second}" for first in "abcde" for second in "abcdef"]
TEXTS = [*np.random.default_rng(0).choice(WORDS, (400, 12)).tolist(), ["yak", "zebu"]]


def create_term_counts_df(spark, texts):
    rows = [(doc_id, f"doc {doc_id}", terms) for doc_id, terms in enumerate(texts)]
    return analysis.count_terms(
        create_df(
            spark, rows, "doc_id bigint, title string, terms array<string>"
        ).coalesce(1)
    )


@pytest.fixture(scope="module")
def matrix(spark):
    return tfidf.fit_tfidf_matrix(create_term_counts_df(spark, TEXTS), len(WORDS))


@pytest.fixture(scope="module")
def model(matrix):
    return ConceptModel.fit(matrix, 5)


@pytest.fixture(scope="module")
def analyzer(spark):
    return analysis.Analyzer(
        create_df(spark, [], SCHEMAS["lemma_forms"]),
        create_df(spark, [], SCHEMAS["stop_words"]),
    )


@pytest.fixture
def python_steps(capsys):
    """Return a function that counts the Python operators in a DataFrame's plan, up to the first cached relation."""

    def count_python_operators(df):
        df.explain()
        return len(
            re.findall(
                "MapInArrow|ArrowEvalPython",
                capsys.readouterr().out.partition("InMemoryRelation")[0],
            )
        )

    return count_python_operators


@pytest.fixture
def workers(spark, python_steps, monkeypatch):
    """Record the number of Python workers in the plan of each DataFrame written during a test."""
    counts, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: counts.append(python_steps(df)) or get_writer(df)),
    )
    return counts


@pytest.fixture
def arrivals(spark, monkeypatch):
    """Return a function that counts a module's input batches in two accumulators: within and over ``PIECE_BYTES``."""

    def track_batches(module):
        small = spark.sparkContext.accumulator(0)
        large = spark.sparkContext.accumulator(0)
        in_pieces = pieces.in_pieces

        def count_batch(batch):
            (large if batch.nbytes > PIECE_BYTES else small).add(1)
            return batch

        monkeypatch.setattr(
            module,
            "in_pieces",
            lambda batches, **kwargs: in_pieces(map(count_batch, batches), **kwargs),
        )
        return small, large

    monkeypatch.setattr(pieces, "PIECE_BYTES", PIECE_BYTES)
    with with_settings(spark, {BATCH_BYTES_CONF: "1m"}):
        spark.conf.unset(BATCH_BYTES_CONF)
        yield track_batches
        assert spark.conf.get(BATCH_BYTES_CONF, None) is None


def test_similar_docs_projects_normalizes_and_scores_in_one_worker(
    spark, model, python_steps, tmp_path
):
    requests_df = create_df(
        spark, [(1, "doc 3"), (2, "doc 400"), (3, None)], "probe_id int, phrase string"
    )
    model.save(str(tmp_path))
    actual_df = search.similar_docs(model, requests_df, "probe_id", len(TEXTS))
    expected_df = search.similar_docs(
        ConceptModel.load(spark, str(tmp_path)), requests_df, "probe_id", len(TEXTS)
    )
    assert python_steps(actual_df) == 1
    assert len(rows := actual_df.collect()) == len(TEXTS) - 1
    assert_same_rows(rows, expected_df.collect())


def test_fit_respects_batch_size_limit(spark, model, arrivals):
    batch_counters = [arrivals(lookup), arrivals(sparse)]
    refitted_model = ConceptModel.fit(
        tfidf.fit_tfidf_matrix(create_term_counts_df(spark, TEXTS), len(WORDS)), 5
    )
    assert refitted_model.sigmas == pytest.approx(model.sigmas)
    assert [(small.value > 0, large.value) for small, large in batch_counters] == [
        (True, 0)
    ] * 2


def test_session_batch_size_limit_is_not_overridden(spark):
    with with_settings(spark, {BATCH_BYTES_CONF: "123456"}):
        with pieces.small_batches(spark):
            assert spark.conf.get(BATCH_BYTES_CONF) == "123456"
        assert spark.conf.get(BATCH_BYTES_CONF) == "123456"


def test_downstream_step_reuses_upstream_cache(spark, matrix):
    call_count = spark.sparkContext.accumulator(0)
    documents_df = create_df(spark, [(1, WORDS)], "doc_id bigint, terms array<string>")
    with cached(
        lookup.count_tokens(
            documents_df, "terms", lambda term: call_count.add(1) or term
        )
    ) as term_counts_df:
        assert (
            term_counts_df.count()
            == len(tfidf.vectorize(term_counts_df, matrix.vocabulary).collect())
            == 1
        )
    assert call_count.value == len(WORDS)


def test_standing_queries_use_one_worker_per_task(
    spark, model, analyzer, workers, arrivals, tmp_path
):
    revisions = [
        (doc_id, build_page_xml(doc_id, 1, " ".join(terms)))
        for doc_id, terms in enumerate(TEXTS)
    ]
    feed = ParquetFeed.replay(
        create_df(spark, revisions, "edit_id bigint, page_xml string"),
        "edit_id",
        f"{tmp_path}/feed",
        2,
    )
    queries_df = create_df(spark, [(1, WORDS[:3])], "probe_id int, terms array<string>")
    expected = (
        search.docs_for_query(model, queries_df, "probe_id")
        .select("rank", "doc_id", "score")
        .collect()
    )

    store = Store(spark, f"{tmp_path}/matches")
    small, large = arrivals(brackets)
    match_standing_queries(
        feed.stream(), queries_df, "probe_id", model, analyzer, store
    ).awaitTermination()
    assert_same_rows(
        store.read("matches").select("rank", "edit_id", "score").collect(), expected
    )
    assert max(workers) == 1 and small.value > 0 and large.value == 0


def test_article_rendering_and_fold_in_respect_batch_size_limit(
    spark, workers, arrivals, tmp_path
):
    articles = [*TEXTS, ["no", "1"]]
    tables = {
        "corpus_docs": [
            (doc_id, f"doc {doc_id}", " ".join(terms), None)
            for doc_id, terms in enumerate(TEXTS[:-1])
        ],
        "wiki_dump": [
            (doc_id, "dump.xml", build_page_xml(doc_id, 1, " ".join(terms * 4)))
            for doc_id, terms in enumerate(articles)
        ],
        "lemma_forms": [],
        "stop_words": [],
    }
    for name, rows in tables.items():
        create_df(spark, rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    batch_counters = [arrivals(brackets), arrivals(lookup)]
    actual = (
        fold_in_articles(spark, str(tmp_path))
        .select("doc_id", "known_count", "unknown_count", "fit")
        .collect()
    )
    # The number of concepts equals the vocabulary size, so the projection is lossless.
    assert_same_rows(
        actual,
        [
            *((doc_id, 48, 0, 1.0) for doc_id in range(400)),
            (400, 0, 8, None),
            (401, 0, 0, None),
        ],
    )
    assert max(workers) == 1
    assert [(small.value > 0, large.value) for small, large in batch_counters] == [
        (True, 0)
    ] * 2


def test_retrieval_evaluation_respects_batch_size_limit(
    spark, matrix, arrivals, monkeypatch
):
    labels_df = create_df(
        spark,
        [(doc_id, f"topic {doc_id % 8}", None) for doc_id in range(len(TEXTS))],
        SCHEMAS["doc_topics"],
    )
    oversized_count = spark.sparkContext.accumulator(0)
    paired = matching.paired

    def spy_paired(*args):
        oversized_count.add(int((pairs := paired(*args)).nbytes > 1.1 * PIECE_BYTES))
        return pairs

    with monkeypatch.context() as patch:
        patch.setattr(pieces, "PIECE_BYTES", 1 << 24)
        expected = retrieval.evaluate_retrieval(
            matrix, labels_df, [2, 10, 25]
        ).collect()
    monkeypatch.setattr(matching, "paired", spy_paired)
    small, large = arrivals(sparse)
    assert_same_rows(
        retrieval.evaluate_retrieval(matrix, labels_df, [2, 10, 25]).collect(), expected
    )
    assert len(expected) == 4 * 8 and small.value > 0
    assert (large.value, oversized_count.value) == (0, 0)
