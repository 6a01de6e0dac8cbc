"""Check that the final output of each replayed stream matches the batch result over the full table."""

from collections import Counter, defaultdict
from datetime import timedelta

from tests import brute_force
from tests.compare import assert_same_rows
from textlens.queries import streams


def test_review_ingestion(run, expected):
    arrivals = sorted(
        expected.table("review_lines"), key=lambda row: row.received_at, reverse=True
    )
    first_seen = {
        brute_force.md5(row.line): row.received_at
        for row in arrivals
        if row.line is not None
    }
    rows = [
        (r.id, r.rating, r.polarity, r.text, first_seen[r.id]) for r in expected.reviews
    ]
    assert_same_rows(run(streams.stream_review_intake), rows)


def test_rating_model(run, expected):
    assert_same_rows(run(streams.stream_naive_bayes), expected.rating_model.table())


def test_post_predictions(run, expected):
    rows = [
        (p.post_id, p.film_id, p.received_at, p.predicted, p.score)
        for p in expected.posts
    ]
    assert_same_rows(run(streams.stream_classify_reviews), rows)


def test_daily_film_sentiment(run, expected):
    posts_by_film_day, rows = defaultdict(list), []
    for post in expected.posts:
        if post.film_id is not None and post.posted_at is not None:
            posts_by_film_day[post.film_id, post.posted_at.date()].append(post)
    for key, posts in posts_by_film_day.items():
        predicted = [post.predicted for post in posts]
        num_late = sum(
            post.received_at - post.posted_at > timedelta(hours=24) for post in posts
        )
        rows.append(
            (
                *key,
                len(posts),
                predicted.count(5),
                num_late,
                predicted[0] and sum(predicted) / len(posts),
            )
        )
    assert_same_rows(run(streams.stream_film_sentiment), rows)


def test_latest_page_state(run, expected):
    revisions, rows = defaultdict(set), []
    for page in expected.edits.values():
        revisions[page.page_id].add(page.revision_id)
    for page_id, page in brute_force.get_latest_revisions(
        expected.edits.values()
    ).items():
        page_type = brute_force.verdict(page)
        text = (
            brute_force.wikitext_to_plain_text(page.wikitext)
            if page_type == "article"
            else None
        )
        rows.append(
            (
                page_id,
                page.revision_id,
                page.title,
                page_type,
                text,
                len(revisions[page_id]),
            )
        )
    assert_same_rows(run(streams.stream_page_edits), rows)


def test_saved_queries(run, expected):
    ref, rows = expected.corpus, []
    embeddings = {
        edit_id: ref.embed(
            ref.weigh(
                Counter(
                    expected.terms(brute_force.wikitext_to_plain_text(page.wikitext))
                )
            )
        )
        for edit_id, page in expected.edits.items()
        if brute_force.verdict(page) == "article"
    }
    for saved in expected.distinct("saved_probes", "probe_id", "docs_for_query"):
        if query := ref.query(saved.terms):
            scores = {
                edit_id: float(embedding @ ref.embed(query))
                for edit_id, embedding in embeddings.items()
            }
            top = sorted(
                scores, key=lambda edit_id: (-round(scores[edit_id], 6), -edit_id)
            )[:10]
            rows += [
                (saved.probe_id, rank, e, expected.edits[e].page_id, scores[e])
                for rank, e in enumerate(top, 1)
            ]
    assert_same_rows(run(streams.stream_saved_queries), rows, 1e-7)


def test_vocabulary(run, expected):
    m = expected.corpus
    dated_docs = sorted(
        (doc for doc in expected.table("corpus_docs") if doc.added_at),
        key=lambda doc: doc.added_at,
    )
    first_added = {
        term: doc.added_at
        for doc in reversed(dated_docs)
        for term in m.bags.get(doc.doc_id, ())
    }
    rows = [
        (i, t, m.corpus_count[t], m.doc_freq[t], m.idf[i], first_added.get(t))
        for i, t in enumerate(m.terms)
    ]
    assert_same_rows(run(streams.stream_vocabulary), rows)


def test_similar_terms(run, expected):
    rows = []
    for request in expected.distinct("search_log", "request_id", "similar_terms"):
        hits = expected.corpus.answer(request.kind, request.phrase, None).get(-1, [])
        rows.append(
            (
                request.request_id,
                request.phrase,
                [row[2] for row in hits],
                [row[3] for row in hits],
            )
        )
    assert_same_rows(run(streams.stream_similar_terms), rows, 1e-7)
