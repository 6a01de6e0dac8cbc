from collections import Counter, defaultdict

import numpy as np

from tests import brute_force
from tests.compare import assert_same_rows
from textlens.queries import wiki


def test_scan_finds_all_complete_page_blocks(run, expected):
    assert_same_rows(
        run(wiki.scan_wiki_pages), [(name, xml) for name, xml, _ in expected.blocks]
    )


def test_parsing_flags_corrupt_blocks(run, expected):
    def get_fields(p):
        return (
            (p.page_id, p.revision_id, p.title, p.ns, p.has_redirect, p.wikitext)
            if p
            else (None,) * 6
        )

    assert_same_rows(
        run(wiki.parse_wiki_pages),
        [(name, *get_fields(p), p is None) for name, _, p in expected.blocks],
    )


def test_page_classification(run, expected):
    rows = [
        (p.page_id, p.revision_id, p.title, brute_force.verdict(p))
        for p in expected.pages
    ]
    assert_same_rows(run(wiki.filter_articles), rows)


def test_plain_text(run, expected):
    rows = [
        (
            p.page_id,
            p.revision_id,
            p.title,
            brute_force.wikitext_to_plain_text(p.wikitext),
        )
        for p in expected.pages
    ]
    assert_same_rows(run(wiki.wiki_plain_text), rows)


def test_ingestion_report_counts_every_block(run, expected):
    groups = defaultdict(list)
    blocks_per_file = Counter(name for name, _, _ in expected.blocks)
    for name, xml, page in expected.blocks:
        groups[name, brute_force.verdict(page) if page else "corrupt"].append(
            (xml, page)
        )
    rows = []
    for (name, page_type), blocks in groups.items():
        page_ids = {page.page_id for _, page in blocks if page}
        num_bytes = sum(len(xml.encode()) for xml, _ in blocks)
        rows.append(
            (
                name,
                page_type,
                len(blocks),
                len(page_ids),
                num_bytes,
                len(blocks) / blocks_per_file[name],
            )
        )
    assert_same_rows(run(wiki.dump_intake_report), rows)


def test_articles_use_latest_revisions(run, expected):
    assert_same_rows(
        run(wiki.wiki_articles),
        [(doc, *values) for doc, values in expected.articles.items()],
    )


def test_article_terms(run, expected):
    rows = [
        (doc, title, expected.terms(text))
        for doc, (_, title, text) in expected.articles.items()
    ]
    assert_same_rows(run(wiki.wiki_article_terms), rows)


def test_tfidf_matrix_entries(run, expected):
    ref = expected.wiki
    rows = [
        (
            doc,
            term_id,
            ref.titles[doc],
            ref.terms[term_id],
            ref.bags[doc][ref.terms[term_id]],
            weight,
        )
        for doc, row in ref.rows.items()
        for term_id, weight in row.items()
    ]
    assert_same_rows(run(wiki.wiki_tfidf_matrix), rows)


def test_concept_report_and_summary(run, expected):
    ref, report, summary = expected.wiki, [], []
    for concept, sigma in enumerate(ref.sigmas[:10]):
        top_by_kind = {
            "term": ref.best_terms(ref.v[:, concept]),
            "doc": ref.best_docs(ref.us[:, concept] / sigma),
        }
        report += [
            (concept, kind, rank, sigma, *item)
            for kind, top in top_by_kind.items()
            for rank, *item in top
        ]
        summary.append(
            (
                concept,
                sigma,
                *(", ".join(row[2] for row in top) for top in top_by_kind.values()),
            )
        )
    assert_same_rows(run(wiki.wiki_lsa_report), report, 1e-7)
    assert_same_rows(run(wiki.wiki_concept_summary), summary, 1e-7)


def test_search_handles_all_four_request_types(run, expected):
    rows = [
        (request.probe_id, source_id, rank, request.kind, *item)
        for request in expected.table("saved_probes")
        for source_id, hits in expected.wiki.answer(
            request.kind, request.phrase, request.terms
        ).items()
        for rank, *item in hits
    ]
    assert_same_rows(run(wiki.wiki_lsa_search), rows, 1e-7)


def test_fold_in_projects_articles_into_corpus_lsa_space(run, expected):
    ref, rows = expected.corpus, []
    for doc, (_, _, text) in expected.articles.items():
        terms = expected.terms(text)
        weights = ref.weigh(Counter(terms))
        in_vocab = sum(term in ref.term_id for term in terms)
        embedding = ref.embed(weights)
        norm = np.linalg.norm(list(weights.values()))
        rows.append(
            (
                doc,
                in_vocab,
                len(terms) - in_vocab,
                embedding,
                np.linalg.norm(embedding) / norm if norm else None,
            )
        )
    assert_same_rows(run(wiki.fold_in_articles), rows, 1e-6)


def test_upsert_matches_full_rebuild(run, expected):
    before = expected.articles
    after = expected.edited_articles

    def get_change_type(doc):
        if doc not in before or doc not in after:
            return "inserted" if doc in after else "deleted"
        return "unchanged" if before[doc] == after[doc] else "updated"

    rows = [
        (doc, get_change_type(doc), *after.get(doc, (None,) * 3))
        for doc in before | after
    ]
    assert_same_rows(run(wiki.upsert_articles), rows)


def test_refreshed_term_stats_match_full_recompute(run, expected):
    before = expected.wiki
    after = expected.article_matrix(expected.edited_articles)
    rows = []
    for term in before.doc_freq | after.doc_freq:
        doc_freq = after.doc_freq[term]
        idf = brute_force.idf(len(after.docs), doc_freq) if doc_freq else None
        rows.append(
            (term, before.doc_freq[term], doc_freq, after.corpus_count[term], idf)
        )
    assert_same_rows(run(wiki.refresh_term_stats), rows)


def test_refreshed_index_matches_full_fold_in(run, expected):
    ref, rows = expected.wiki, []
    for doc, article in expected.edited_articles.items():
        if len(terms := expected.terms(article[2])) > 1:
            rows.append(
                (
                    doc,
                    *article[:2],
                    expected.articles.get(doc) != article,
                    ref.embed(ref.weigh(Counter(terms))),
                )
            )
    assert_same_rows(run(wiki.refresh_wiki_index), rows, 1e-6)


def test_redirect_resolution_matches_brute_force(run, expected):
    latest = brute_force.get_latest_revisions(expected.pages).values()
    pages = [
        (p.page_id, p.title, brute_force.verdict(p), brute_force.redirect_target(p))
        for p in latest
    ]
    assert_same_rows(run(wiki.resolve_redirects), brute_force.walk(pages))


def test_concept_drift_matches_dense_reference(run, expected):
    old = expected.wiki
    new = expected.article_matrix(expected.edited_articles)
    in_old_vocab = np.array([term in old.term_id for term in new.terms], bool)
    cosines = np.abs(
        new.v[in_old_vocab].T
        @ old.v[[old.term_id[term] for term in new.terms if term in old.term_id]]
    )
    actual = np.array(sorted(run(wiki.concept_drift)), float).reshape(-1, 6)
    assert_same_rows(
        actual[:, :2].tolist(),
        [(float(n), sigma) for n, sigma in enumerate(new.sigmas)],
        1e-6,
    )

    # Concepts with equal singular values are only unique up to rotation, so compare sums over each tied group.
    ties, old_ties = (
        np.isclose(model.sigmas[:, None], model.sigmas) for model in (new, old)
    )
    np.testing.assert_allclose(
        ties @ actual[:, 4], ties @ np.sum(cosines**2, axis=1), atol=1e-6
    )
    np.testing.assert_allclose(
        ties @ actual[:, 5], ties @ np.sum(new.v[~in_old_vocab] ** 2, axis=0), atol=1e-6
    )
    for row, row_cosines, tie_mask in zip(actual, cosines, ties):
        if (
            tie_mask.sum() == 1
            and row_cosines.max(initial=0) > 1e-4
            and old_ties[row_cosines.argmax()].sum() == 1
        ):
            np.testing.assert_allclose(
                row[2:4], [row_cosines.argmax(), row_cosines.max()], atol=1e-6
            )
