import math
from collections import Counter
from itertools import combinations

import numpy as np

from tests import brute_force
from tests.compare import assert_same_rows
from textlens.queries import concepts


def test_singular_values(run, expected):
    tfidf = expected.corpus
    explained = [
        np.sum(tfidf.sigmas[: n + 1] ** 2) for n in range(len(tfidf.sigmas))
    ] / np.sum(tfidf.a**2)
    assert_same_rows(
        run(concepts.truncated_svd), zip(range(100), tfidf.sigmas, explained), 1e-8
    )


def test_document_embeddings(run, expected):
    tfidf = expected.corpus
    rows = [
        (doc, tfidf.titles[doc], row, np.linalg.norm(row))
        for doc, row in zip(tfidf.docs, tfidf.us)
    ]
    assert_same_rows(run(concepts.doc_embeddings), rows, 1e-6)


def test_term_embeddings(run, expected):
    tfidf = expected.corpus
    rows = [
        (term_id, tfidf.terms[term_id], row, np.linalg.norm(row))
        for term_id, row in enumerate(tfidf.v * tfidf.sigmas)
    ]
    assert_same_rows(run(concepts.term_embeddings), rows, 1e-6)


def test_top_terms_and_documents_per_concept(run, expected):
    tfidf = expected.corpus
    top_concepts = range(min(10, len(tfidf.sigmas)))
    term_rows = [
        (c, *row) for c in top_concepts for row in tfidf.best_terms(tfidf.v[:, c])
    ]
    doc_rows = [
        (c, *row)
        for c in top_concepts
        for row in tfidf.best_docs(tfidf.us[:, c] / tfidf.sigmas[c])
    ]
    assert_same_rows(run(concepts.top_terms_per_concept), term_rows, 1e-7)
    assert_same_rows(run(concepts.top_docs_per_concept), doc_rows, 1e-7)


def _validate_and_measure_directions(rows, matrix):
    """Check that the singular vectors are orthonormal and capture at least 98% of the optimal energy.

    Return the reported singular values, the norms of ``matrix`` times each vector, and the exact singular values.
    """
    exact_sigmas = np.sqrt(np.linalg.eigvalsh(matrix @ matrix.T).clip(min=0))[::-1][
        :100
    ]
    exact_sigmas = exact_sigmas[exact_sigmas > 1e-6 * exact_sigmas.max(initial=0)]
    rows = sorted(rows)
    assert [row[0] for row in rows] == list(range(len(exact_sigmas)))
    singular_vectors = (
        np.array([row[2] for row in rows]).reshape(len(rows), matrix.shape[1]).T
    )
    np.testing.assert_allclose(
        singular_vectors.T @ singular_vectors, np.eye(len(rows)), atol=1e-9
    )
    projection_norms = np.linalg.norm(matrix @ singular_vectors, axis=0)
    assert np.sum(projection_norms**2) >= 0.98 * np.sum(exact_sigmas**2)
    return np.array([row[1] for row in rows]), projection_norms, exact_sigmas


def test_approx_svd_is_close_to_exact_svd(run, expected):
    sigmas, projection_norms, exact_sigmas = _validate_and_measure_directions(
        run(concepts.approx_svd), expected.corpus.a
    )
    np.testing.assert_allclose(sigmas, projection_norms, rtol=1e-6)
    np.testing.assert_allclose(sigmas, exact_sigmas, rtol=0.05)


def test_incremental_svd_update_is_close_to_full_refit(run, expected):
    docs = expected.table("corpus_docs")
    base_doc_ids = [
        doc.doc_id
        for doc in docs
        if doc.added_at is None or doc.added_at < concepts.NEW_DOCUMENTS_CUTOFF
    ]
    base_tfidf = brute_force.TfidfMatrix(
        {doc: expected.doc_terms[doc] for doc in base_doc_ids}
    )
    full_matrix = base_tfidf.dense(
        [base_tfidf.weigh(bag) for bag in expected.corpus.bags.values()]
    )
    sigmas, _, exact_sigmas = _validate_and_measure_directions(
        run(concepts.update_svd), full_matrix
    )
    np.testing.assert_allclose(sigmas[:10], exact_sigmas[:10], rtol=0.02)


def test_l2_normalization(run, expected):
    rows = []
    for row in expected.table("embeddings"):
        is_valid = row.embedding is not None and all(
            x is not None and math.isfinite(x) for x in row.embedding
        )
        norm = math.hypot(*row.embedding) if is_valid else None
        rows.append(
            (row.vec_id, norm, [x / norm for x in row.embedding] if norm else None)
        )
    assert_same_rows(run(concepts.normalize_rows), rows)


def test_clustering_converges_with_low_inertia(run, expected):
    doc_ids, points = expected.corpus.doc_units
    rows = sorted(run(concepts.cluster_documents))
    assert [row[0] for row in rows] == doc_ids
    if not rows:
        return
    clusters = np.array([row[1] for row in rows])
    distances = np.array([row[2] for row in rows])
    assert 0 <= clusters.min() and clusters.max() < 20
    cluster_ids, assignments = np.unique(clusters, return_inverse=True)
    centroid_distances = np.array(
        [
            np.linalg.norm(points - points[clusters == c].mean(axis=0), axis=1)
            for c in cluster_ids
        ]
    )
    np.testing.assert_allclose(
        distances,
        centroid_distances[assignments, np.arange(len(assignments))],
        atol=1e-6,
    )
    assert np.mean(distances <= centroid_distances.min(axis=0) + 1e-4) >= 0.97
    assert np.sum(distances**2) <= 0.78 * np.sum((points - points.mean(axis=0)) ** 2)


def test_concept_features_predict_held_out_topics(run, expected):
    rows = run(concepts.concept_topic_classifier)
    labels = [
        (doc, expected.topic_side(doc), expected.topics.get(doc))
        for doc in expected.corpus.docs
    ]
    assert_same_rows([row[:3] for row in rows], labels)
    assert {row[3] for row in rows} <= (
        {topic for _, split, topic in labels if split == "train"} or {None}
    )
    is_correct = [
        topic == predicted for _, split, topic, predicted in rows if split == "test"
    ]
    if len(is_correct) >= 100:
        assert np.mean(is_correct) >= (0.75 if len(is_correct) >= 1_000 else 0.6)


def test_coherence(run, expected):
    tfidf = expected.corpus
    rows = sorted(run(concepts.concept_coherence))

    def compute_npmi(term_a, term_b):
        joint_count = sum(
            term_a in bag and term_b in bag for bag in tfidf.bags.values()
        )
        num_docs = len(tfidf.docs)
        if joint_count in (0, num_docs):
            return 1.0 if joint_count else -1.0
        return math.log(
            joint_count * num_docs / (tfidf.doc_freq[term_a] * tfidf.doc_freq[term_b])
        ) / math.log(num_docs / joint_count)

    assert [row[0] for row in rows] == list(range(len(tfidf.sigmas)))
    for concept, terms, coherence in rows:
        weights = tfidf.v[[tfidf.term_id[term] for term in terms], concept]
        np.testing.assert_allclose(
            weights,
            [row[3] for row in tfidf.best_terms(tfidf.v[:, concept])],
            atol=1e-5,
        )
        scores = [compute_npmi(*pair) for pair in combinations(terms, 2)]
        assert_same_rows([[coherence]], [[np.mean(scores) if scores else None]])


def test_whole_vocabulary_svd_matches_numpy_reference(run, expected):
    tfidf = brute_force.TfidfMatrix(expected.doc_terms, size=None)
    embeddings = (tfidf.v * tfidf.sigmas)[:, :20]
    rows = [
        (term_id, tfidf.terms[term_id], row, np.linalg.norm(row))
        for term_id, row in enumerate(embeddings)
    ]
    assert_same_rows(run(concepts.whole_vocabulary_svd), rows, 1e-4)


def test_retrieval_metrics_match_brute_force_ranking(run, expected):
    def normalize(vectors):
        norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
        return vectors / np.where(norms < 1e-6, np.inf, norms)

    tfidf, rows = expected.corpus, []
    u, sigmas, _ = np.linalg.svd(tfidf.a, full_matrices=False)
    topics, splits = (
        np.array([getter(doc) for doc in tfidf.docs])
        for getter in (expected.topics.get, expected.topic_side)
    )
    for k in (0, 10, 25, 50, 100, 200):
        points = normalize((u * sigmas)[:, :k] if k else tfidf.a)
        for topic in set(topics[splits == "train"]) & set(topics[splits == "test"]):
            scores = (
                points[splits == "test"]
                @ normalize(
                    points[(splits == "train") & (topics == topic)].mean(axis=0)
                )
            ).round(6)
            is_relevant = topics[splits == "test"] == topic
            average_precision = np.mean(
                [is_relevant[scores >= score].mean() for score in scores[is_relevant]]
            )
            rows.append((k, topic, is_relevant.sum(), average_precision))
    assert_same_rows(run(concepts.evaluate_retrieval), rows, 1e-6)


def test_summaries_match_brute_force_sentence_scoring(run, expected):
    tfidf, rows = expected.corpus, []
    texts = {doc.doc_id: doc.text for doc in expected.table("corpus_docs")}
    for doc, doc_vector in zip(*tfidf.doc_units):
        candidates = {}
        for sentence_no, _, sentence, _ in brute_force.split_sentences(
            texts[doc], expected.abbreviations
        ):
            embedding = tfidf.embed(tfidf.weigh(Counter(expected.terms(sentence))))
            if (norm := np.linalg.norm(embedding)) >= 1e-6:
                candidates.setdefault(
                    sentence, (sentence_no, sentence, embedding @ doc_vector / norm)
                )
        top_sentences = sorted(
            candidates.values(), key=lambda row: (-round(row[2], 6), row[0])
        )[:3]
        rows += [(doc, rank, *row) for rank, row in enumerate(top_sentences, start=1)]
    assert_same_rows(run(concepts.summarize_documents), rows, 1e-7)
