from collections import Counter, defaultdict
from datetime import timedelta

from tests import brute_force
from tests.brute_force import normalize_token
from tests.compare import assert_same_rows
from textlens.queries import corpus


def test_tokenize_sentences(run, expected):
    docs = expected.table("corpus_docs")
    rows = [
        (doc.doc_id, *sentence)
        for doc in docs
        for sentence in enumerate(brute_force.tokenize_sentences(doc.text))
    ]
    assert_same_rows(run(corpus.tokenize_sentences), rows)


def test_lemmatize(run, expected):
    rows = [
        (doc.doc_id, expected.lemmas(doc.text)) for doc in expected.table("corpus_docs")
    ]
    assert_same_rows(run(corpus.lemmatize), rows)


def test_every_token_gets_a_valid_pos_tag_and_lemma(run, expected):
    candidates_by_form = defaultdict(set)
    for row in expected.table("lemma_forms"):
        if row.lemma is not None and row.word_class is not None:
            candidates_by_form[row.form].add((row.word_class, row.lemma))
    tagged = run(corpus.lemmatize_in_context)
    tokens = [
        (*key, *token)
        for *key, sentence in run(corpus.tokenize_sentences)
        for token in enumerate(sentence)
    ]
    assert sorted(row[:4] for row in tagged) == sorted(tokens)
    for *_, token, word_class, lemma in tagged:
        stem = token[:-2] if token.endswith(("'s", "’s")) else token
        fallback = {(word_class, expected.lemma_of.get(stem.lower(), stem))}
        assert word_class and (word_class, lemma) in candidates_by_form.get(
            stem.lower(), fallback
        )


def test_normalize_terms(run, expected):
    rows = []
    for doc in expected.table("documents"):
        tokens = brute_force.tokens(doc.text)
        terms = [token.lower() for token in tokens if brute_force.is_term(token)]
        rows.append((doc.doc_id, terms, len(tokens) - len(terms)))
    assert_same_rows(run(corpus.normalize_terms), rows)


def test_removes_stop_words_by_exact_match(run, expected):
    rows = []
    for doc in expected.table("corpus_docs"):
        tokens = brute_force.tokens(doc.text)
        filtered_tokens = [
            token for token in tokens if token not in expected.stop_words
        ]
        rows.append((doc.doc_id, filtered_tokens, len(tokens) - len(filtered_tokens)))
    assert_same_rows(run(corpus.remove_stop_words), rows)


def test_term_lists(run, expected):
    rows = [
        (doc, expected.corpus.titles[doc], terms)
        for doc, terms in expected.doc_terms.items()
    ]
    assert_same_rows(run(corpus.documents_to_terms), rows)
    assert_same_rows(
        run(corpus.filter_min_terms), [row for row in rows if len(row[2]) > 1]
    )


def test_document_counts(run, expected):
    tfidf = expected.corpus
    lengths = [len(terms) for terms in expected.doc_terms.values()]
    row = (
        len(lengths),
        lengths.count(0),
        lengths.count(1),
        len(tfidf.docs),
        tfidf.corpus_count.total(),
        len(tfidf.corpus_count),
    )
    assert_same_rows(run(corpus.count_documents), [row])


def test_row_numbers_are_contiguous(run, expected):
    tfidf = expected.corpus
    assert_same_rows(
        run(corpus.assign_doc_ids),
        [(doc, row, tfidf.titles[doc]) for row, doc in enumerate(tfidf.docs)],
    )


def test_vocabulary_and_idf(run, expected):
    tfidf = expected.corpus
    assert_same_rows(
        run(corpus.build_vocabulary),
        [(i, term, tfidf.corpus_count[term]) for i, term in enumerate(tfidf.terms)],
    )
    assert_same_rows(
        run(corpus.fit_idf),
        [
            (i, term, tfidf.doc_freq[term], tfidf.idf[i])
            for i, term in enumerate(tfidf.terms)
        ],
    )


def test_term_counts(run, expected):
    tfidf, rows = expected.corpus, []
    for doc, row in tfidf.rows.items():
        counts = [tfidf.bags[doc][tfidf.terms[term_id]] for term_id in row]
        rows.append((doc, list(row), counts, tfidf.bags[doc].total() - sum(counts)))
    assert_same_rows(run(corpus.term_counts), rows)


def test_tfidf_matrix_rows_and_cells(run, expected):
    tfidf = expected.corpus
    rows = [
        (doc, tfidf.titles[doc], list(row), list(row.values()))
        for doc, row in tfidf.rows.items()
    ]
    assert_same_rows(run(corpus.document_term_matrix), rows)
    cells = [
        (d, t, tfidf.terms[t], tfidf.bags[d][tfidf.terms[t]], weight)
        for d in tfidf.docs
        for t, weight in tfidf.rows[d].items()
    ]
    assert_same_rows(run(corpus.tfidf_cells), cells)


def test_top_keywords(run, expected):
    tfidf, rows = expected.corpus, []
    for doc, row in tfidf.rows.items():
        top_term_ids = sorted(
            (t for t in row if row[t] > 0), key=lambda t: (-round(row[t], 6), t)
        )[:10]
        rows += [
            (doc, rank, tfidf.terms[t], row[t])
            for rank, t in enumerate(top_term_ids, start=1)
        ]
    assert_same_rows(run(corpus.top_keywords), rows)


def test_vocabulary_coverage_matches_brute_force(run, expected):
    rows = []
    for size in corpus.CANDIDATE_VOCABULARY_SIZES:
        tfidf = brute_force.TfidfMatrix(expected.doc_terms, size=size)
        covered = sum(tfidf.corpus_count[term] for term in tfidf.terms)
        lengths = [len(row) for row in tfidf.rows.values()]
        coverage = covered / tfidf.corpus_count.total() if covered else None
        rows.append(
            (size, len(tfidf.terms), covered, coverage, sum(lengths), lengths.count(0))
        )
    assert_same_rows(run(corpus.vocabulary_coverage), rows)


def test_approx_vocabulary_is_within_error_bounds(run, expected):
    counts = expected.corpus.corpus_count
    estimates = dict(run(corpus.approx_vocabulary))
    total = counts.total()
    assert {
        term for term, count in counts.items() if count > total / 5_000
    } <= estimates.keys()
    for term, estimate in estimates.items():
        assert counts[term] >= max(1, total / 10_000)
        assert abs(estimate - counts[term]) <= total / 20_000


def test_approx_corpus_profile_is_within_error_bounds(run, expected):
    docs_by_period = defaultdict(list)
    for doc in expected.table("corpus_docs"):
        week = (
            str(doc.added_at.date() - timedelta(doc.added_at.weekday()))
            if doc.added_at
            else "undated"
        )
        for period in (week, "all"):
            docs_by_period[period].append(expected.doc_terms[doc.doc_id])
    profile = run(corpus.approx_corpus_profile)
    assert sorted(row[0] for row in profile) == sorted(docs_by_period)
    for period, num_docs, occurrences, distinct_count, *quantiles in profile:
        lengths, terms = [
            len(doc_terms) for doc_terms in docs_by_period[period]
        ], set().union(*docs_by_period[period])
        assert (num_docs, occurrences) == (len(lengths), sum(lengths))
        assert abs(distinct_count - len(terms)) <= max(2, 0.05 * len(terms))
        for probability, value in zip((0.5, 0.99), quantiles):
            assert value in lengths
            assert sum(n < value for n in lengths) / num_docs <= probability + 0.005
            assert sum(n <= value for n in lengths) / num_docs >= probability - 0.005


def test_attaches_current_labels(run, expected):
    labelled = [
        (doc, row)
        for doc, row in expected.corpus.rows.items()
        if doc in expected.topics
    ]
    rows = [
        (doc, expected.topics[doc], list(row), list(row.values()))
        for doc, row in labelled
    ]
    assert_same_rows(run(corpus.attach_labels), rows)


def test_topic_predictions(run, expected):
    tfidf = expected.corpus
    train_rows = [
        (expected.topics[doc], row)
        for doc, row in tfidf.rows.items()
        if expected.topic_side(doc) == "train"
    ]
    model = brute_force.Bayes(train_rows, len(tfidf.terms))
    rows = [
        (d, expected.topic_side(d), expected.topics.get(d), *model.predict(row))
        for d, row in tfidf.rows.items()
    ]
    assert_same_rows(run(corpus.topic_classifier), rows)


def test_context_term_matrix_uses_tagged_lemmas(run, expected):
    lemmas, rows = defaultdict(list), []
    for doc_id, *_, lemma in sorted(run(corpus.lemmatize_in_context)):
        lemmas[doc_id].append(lemma)
    terms = {
        doc.doc_id: [
            w.lower()
            for w in lemmas[doc.doc_id]
            if brute_force.is_term(w) and w not in expected.stop_words
        ]
        for doc in expected.table("corpus_docs")
    }
    weights_by_doc = brute_force.TfidfMatrix(terms).rows
    for doc in expected.table("corpus_docs"):
        num_changed = sum(
            tagged != baseline
            for tagged, baseline in zip(
                lemmas[doc.doc_id], expected.lemmas(doc.text), strict=True
            )
        )
        row = weights_by_doc.get(doc.doc_id)
        sparse_vector = (None, None) if row is None else (list(row), list(row.values()))
        rows.append(
            (doc.doc_id, doc.title, terms[doc.doc_id], num_changed, *sparse_vector)
        )
    assert_same_rows(run(corpus.context_term_matrix), rows)


def test_learn_abbreviations(run, expected):
    assert_same_rows(
        run(corpus.learn_abbreviations),
        [(word, *row) for word, row in expected.abbreviations.items()],
    )


def test_split_sentences(run, expected):
    docs = expected.table("corpus_docs")
    abbreviations = expected.abbreviations
    rows = [
        (doc.doc_id, *row)
        for doc in docs
        for row in brute_force.split_sentences(doc.text, abbreviations)
    ]
    assert_same_rows(run(corpus.split_sentences), rows)


def test_predicted_lemmas_cover_all_words_and_beat_identity_baseline(run, expected):
    counts = Counter(
        normalize_token(token)
        for doc in expected.table("corpus_docs")
        for token in brute_force.tokens(doc.text)
    )
    lexicon = {
        form: lemma.lower()
        for form, lemma in expected.lemma_of.items()
        if form and form == form.lower()
    }
    lemma_votes = defaultdict(Counter)
    for tag in expected.table("token_tags"):
        if tag.token and tag.lemma is not None:
            lemma_votes[normalize_token(tag.token)][tag.lemma.lower()] += 1
    majority_lemmas = {
        word: min(votes, key=lambda lemma: (-votes[lemma], lemma))
        for word, votes in lemma_votes.items()
    }
    rows = [
        (word, brute_force.side(lemma), counts[word], lemma)
        for word, lemma in lexicon.items()
    ]
    rows += [
        (word, "unlisted", count, majority_lemmas.get(word))
        for word, count in counts.items()
        if word not in lexicon
    ]

    actual = run(corpus.guess_lemmas)
    assert_same_rows(
        [row[:4] for row in actual], [row for row in rows if row[0].isalpha()]
    )
    assert all(predicted and predicted == predicted.lower() for *_, predicted in actual)
    predict_lemma = brute_force.fit_suffix_lemmatizer(
        {word: lemma for word, split, _, lemma, _ in actual if split == "train"}
    )
    assert [row[-1] for row in actual] == [predict_lemma(row[0]) for row in actual]
    for eval_split, min_accuracy in (("test", 0.9), ("unlisted", 0.95)):
        eval_rows = [
            (word, lemma, predicted)
            for word, split, _, lemma, predicted in actual
            if split == eval_split and lemma
        ]
        num_correct, num_baseline_correct = (
            sum(row[column] == row[1] for row in eval_rows) for column in (2, 0)
        )
        assert (
            not eval_rows
            or num_correct >= min_accuracy * len(eval_rows)
            and num_correct > num_baseline_correct
        )


def test_term_matrix_with_predicted_lemmas(run, expected):
    lexicon = {
        form: lemma.lower()
        for form, lemma in expected.lemma_of.items()
        if form and form == form.lower()
    }
    predict_lemma = brute_force.fit_suffix_lemmatizer(
        {form: lemma for form, lemma in lexicon.items() if form.isalpha()}
    )
    stop_words = {word.lower() for word in expected.stop_words if word}

    def extract_terms(token):
        forms = word, predicted = normalize_token(token), predict_lemma(
            normalize_token(token)
        )
        use_prediction = (
            word not in lexicon
            and all(map(brute_force.is_term, forms))
            and stop_words.isdisjoint(forms)
        )
        return (
            [predicted]
            if use_prediction and predicted != word
            else expected.terms(token)
        )

    tokens_by_doc = {
        doc.doc_id: brute_force.tokens(doc.text)
        for doc in expected.table("corpus_docs")
    }
    tfidf = brute_force.TfidfMatrix(
        {
            doc: [term for token in tokens for term in extract_terms(token)]
            for doc, tokens in tokens_by_doc.items()
        }
    )
    rows = [
        (doc, expected.corpus.titles[doc], list(row), list(row.values()))
        for doc, row in tfidf.rows.items()
    ]
    assert_same_rows(run(corpus.guessed_term_matrix), rows)
    assert tfidf.corpus_count.total() == expected.corpus.corpus_count.total()
    assert len(tfidf.corpus_count) <= len(expected.corpus.corpus_count)


def test_tags_tokens_within_whole_sentences(run, expected):
    token_positions = [
        (doc.doc_id, sentence_no, *token)
        for doc in expected.table("corpus_docs")
        for sentence_no, _, sentence, _ in brute_force.split_sentences(
            doc.text, expected.abbreviations
        )
        for token in enumerate(brute_force.tokens(sentence))
    ]
    actual = sorted(run(corpus.tag_whole_sentences))
    baseline = sorted(run(corpus.lemmatize_in_context))
    assert [row[:4] for row in actual] == sorted(token_positions)
    assert sum(
        left[3:] == right[3:] for left, right in zip(actual, baseline, strict=True)
    ) >= 0.98 * len(actual)
