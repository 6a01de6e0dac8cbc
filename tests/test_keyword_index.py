"""Keyword index tests, using synthetic documents with Zipf-distributed word frequencies."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.compare import assert_same_rows
from tests.frames import create_df
from textlens.operators import analysis, postings, search, tfidf
from textlens.operators.max_score import BLOCK_POSTINGS, PostingList, best_documents
from textlens.operators.postings import KeywordIndex

REQUEST_SCHEMA = "request_id int, terms array<string>"


def words(seed, count):
    return [f"w{rank}" for rank in np.random.default_rng(seed).zipf(1.3, count) % 300]


DOCUMENTS = {
    doc: ["everywhere", *words(0 if doc % 50 == 0 else doc, 5 + doc % 30)]
    for doc in range(3_000)
}


def posting_list(weights):
    doc_ids = np.flatnonzero(~np.isnan(weights))
    block_maxima = np.maximum.reduceat(
        weights[doc_ids], np.arange(0, len(doc_ids), BLOCK_POSTINGS)
    )
    return PostingList(doc_ids, weights[doc_ids], block_maxima, block_maxima.max())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    documents = create_df(
        spark, DOCUMENTS.items(), "doc_id bigint, terms array<string>"
    )
    path = str(tmp_path_factory.mktemp("keywords"))
    KeywordIndex.build(
        tfidf.fit_tfidf_matrix(analysis.count_terms(documents)),
        path,
        segment_postings=10_000,
    )
    return path


@settings(deadline=None, max_examples=300)
@given(st.integers(0, 10**6), st.integers(1, 6), st.integers(1, 12), st.booleans())
def test_pruning_preserves_top_n_results(seed, n_terms, n, use_threshold):
    rng = np.random.default_rng(seed)
    has_term = rng.random((n_terms, 400)) < rng.random((n_terms, 1)) ** 3
    has_term[:, 0] = True
    weights = np.where(has_term, rng.geometric(0.7, (n_terms, 400)), np.nan)
    query_weights = rng.integers(0, 4, n_terms)
    candidates = np.flatnonzero(has_term.any(axis=0))
    scores = (query_weights @ np.nan_to_num(weights))[candidates]
    top = [idx for _, idx in brute_force.top_n(scores, -candidates, n)]
    hits = best_documents(
        list(zip(query_weights, map(posting_list, weights))),
        n,
        scores[top[-1]] * use_threshold,
    )
    assert list(zip(*hits[:3])) == list(
        zip(candidates[top], has_term.sum(axis=0)[candidates[top]], scores[top])
    )


@pytest.mark.parametrize("batch", [1_000, 20], ids=["one batch", "several"])
def test_search_matches_brute_force_and_prunes_most_postings(
    spark, folder, monkeypatch, request, batch
):
    monkeypatch.setattr(postings, "QUERIES_PER_BATCH", batch)
    if batch == 20:
        request.getfixturevalue("nothing_is_broadcast")
    queries = [
        *(words(10_000 + seed, 4) for seed in range(60)),
        ["everywhere"],
        ["w1", "w1", None],
        ["w1"],
        ["?"],
        None,
    ]
    ref = brute_force.TfidfMatrix(DOCUMENTS, dict.fromkeys(DOCUMENTS))
    index = KeywordIndex(spark, folder)
    actual = search.keyword_search(
        index, create_df(spark, [*enumerate(queries)] * 2, REQUEST_SCHEMA), "request_id"
    )
    assert_same_rows(
        actual.collect(),
        [
            (n, *hit)
            for n, terms in enumerate(queries)
            for hit in ref.keyword_hits(terms)
        ],
    )
    matching_postings = sum(
        ref.doc_freq[term] for terms in queries for term in set(terms or [])
    )
    assert index.postings_scored.value < 0.25 * matching_postings


def test_reads_only_posting_lists_of_query_terms(spark, folder):
    postings_df = KeywordIndex(spark, folder).lists_of(
        create_df(spark, [(3,), (11,)], "term_id int")
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        postings_df._jdf.queryExecution(), "formatted"
    )
    assert (
        re.search(r"PartitionFilters: .*drawer#\d+ = 3", plan)
        and "In(term_id, [11,3])" in plan
    )
    assert max(len(row.doc_ids) for row in postings_df.collect()) < len(DOCUMENTS) / 3


def test_search_handles_large_n_and_empty_requests(spark, folder):
    index = KeywordIndex(spark, folder)
    requests = create_df(spark, [(1, ["everywhere"])], REQUEST_SCHEMA)
    hits = (
        search.keyword_search(index, requests, "request_id", n=40)
        .orderBy("rank")
        .collect()
    )
    assert [row.doc_id for row in hits] == sorted(DOCUMENTS, reverse=True)[:40]
    assert search.keyword_search(index, requests.limit(0), "request_id").collect() == []


def test_posting_lists_from_multiple_arrow_batches_are_zero_copy():
    def make_batch(term_id):
        columns = {
            "doc_ids": [[term_id, 7], [8]],
            "weights": [[1.0, 2.0], [3.0]],
            "block_maxima": [[2.0], [3.0]],
        }
        return pa.record_batch({"term_id": [term_id, term_id + 1]} | columns)

    batches = [make_batch(0), make_batch(2)]
    by_term = postings._posting_lists_by_term(pa.Table.from_batches(batches))
    assert {term: plist.doc_ids.tolist() for term, plist in by_term.items()} == {
        0: [0, 7],
        1: [8],
        2: [2, 7],
        3: [8],
    }
    assert np.shares_memory(by_term[2].weights, batches[1]["weights"].values.to_numpy())
