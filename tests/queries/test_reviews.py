import math
from collections import Counter, defaultdict

import regex

from tests import brute_force
from tests.compare import assert_same_rows
from textlens.queries import reviews


def test_lines_round_trip_through_text_files(run, expected):
    assert_same_rows(
        run(reviews.scan_text_lines), [(line,) for line in expected.lines.elements()]
    )
    rows = [
        (brute_force.md5(line), line, count) for line, count in expected.lines.items()
    ]
    assert_same_rows(run(reviews.distinct_lines), rows)


def test_parses_only_two_field_lines(run, expected):
    rows = [
        (brute_force.md5(line), *brute_force.split_fields(line))
        for line in expected.lines
    ]
    assert_same_rows(
        run(reviews.parse_rated_lines), [row for row in rows if len(row) == 3]
    )


def test_labelled_reviews_and_class_distribution(run, expected):
    assert_same_rows(
        run(reviews.select_by_rating),
        [(r.id, r.rating, r.polarity, r.text) for r in expected.reviews],
    )
    sizes = Counter((review.rating, review.polarity) for review in expected.reviews)
    assert_same_rows(
        run(reviews.rating_set_sizes),
        [(*key, n, n / sizes.total()) for key, n in sizes.items()],
    )


def test_preview_returns_ten_reviews_per_polarity(run, expected):
    rows = []
    for polarity in ("negative", "positive"):
        preview = sorted(
            (r.id, r.rating, r.text) for r in expected.reviews if r.polarity == polarity
        )[:10]
        rows += [
            (polarity, rank, *review) for rank, review in enumerate(preview, start=1)
        ]
    assert_same_rows(run(reviews.preview_reviews), rows)


def test_intake_report_accounts_for_every_row(run, expected):
    polarity_by_rating = {
        "1": "negative",
        "2": "negative",
        "3": "negative",
        "5": "positive",
    }
    counts_by_film, seen = defaultdict(Counter), set()
    for row in expected.table("review_lines"):
        if not brute_force.is_single_line(row.line):
            outcome = "missing"
        elif (row.film_id, row.line) in seen:
            outcome = "repeat"
        else:
            fields = brute_force.split_fields(row.line)
            outcome = (
                polarity_by_rating.get(fields[0], "other")
                if len(fields) == 2
                else "malformed"
            )
        seen.add((row.film_id, row.line))
        counts_by_film[row.film_id][outcome] += 1
    column_order = ("missing", "repeat", "malformed", "other", "negative", "positive")
    rows = [
        (film, counts.total(), *(counts[name] for name in column_order))
        for film, counts in counts_by_film.items()
    ]
    assert_same_rows(run(reviews.review_intake_report), rows)


def test_train_test_split(run, expected):
    rows = [
        (r.id, r.rating, brute_force.sample_hash(r.id), r.side)
        for r in expected.reviews
    ]
    assert_same_rows(run(reviews.train_test_split), rows)


def test_longest_match_segmentation(run, expected):
    assert_same_rows(
        run(reviews.segment_words),
        [(p.post_id, expected.segment(p.text)) for p in expected.posts],
    )


def test_optimal_segmentation(run, expected):
    segmentations = [
        (post, expected.segment(post.text, brute_force.best_cut))
        for post in expected.posts
    ]
    rows = [
        (post.post_id, words, words != expected.segment(post.text))
        for post, words in segmentations
    ]
    assert_same_rows(run(reviews.segment_words_smart), rows)


def test_hashed_term_counts_and_tfidf_weights(run, expected):
    counts = [
        (r.id, *bucket_count)
        for r in expected.reviews
        for bucket_count in r.counts.items()
    ]
    weights = [
        (r.id, b, r.rating, w)
        for r in expected.reviews
        for b, w in expected.weights(r.counts).items()
    ]
    assert_same_rows(run(reviews.hashed_term_counts), counts)
    assert_same_rows(run(reviews.review_tfidf), weights)


def test_idf_is_zero_below_min_doc_freq(run, expected):
    num_reviews = len(expected.reviews)
    rows = [
        (b, n, brute_force.idf(num_reviews, n) if n >= 5 else 0.0)
        for b, n in expected.bucket_freq.items()
    ]
    assert_same_rows(run(reviews.review_idf_min_df), rows)


def test_film_keywords(run, expected):
    bags = defaultdict(Counter)
    for film, _, text in expected.film_lines:
        for word in expected.segment(text):
            bags[film][word] += 1
    doc_freq = Counter(word for bag in bags.values() for word in bag)
    rows = []
    for film, bag in bags.items():
        weights = {
            word: tf * brute_force.idf(len(bags), doc_freq[word])
            for word, tf in bag.items()
        }
        top_words = sorted(bag, key=lambda word: (-round(weights[word], 6), word))[:10]
        rows += [
            (film, rank, word, bag[word], weights[word])
            for rank, word in enumerate(top_words, start=1)
        ]
    assert_same_rows(run(reviews.film_keywords), rows)


def test_review_concepts(run, expected):
    tfidf = brute_force.TfidfMatrix(
        {review.id: review.words for review in expected.reviews}
    )
    rows = [
        (concept, rank, sigma, word, weight)
        for concept, sigma in enumerate(tfidf.sigmas[:10])
        for rank, _, word, weight in tfidf.best_terms(tfidf.v[:, concept])
    ]
    assert_same_rows(run(reviews.review_concepts), rows, 1e-7)


def test_discovers_words_by_pmi_and_branching_entropy(run, expected):
    han_spans = [
        span
        for review in expected.reviews
        for span in regex.findall(r"\p{Script=Han}+", review.text)
    ]
    contexts, rows = defaultdict(list), []
    for span in han_spans:
        for start in range(len(span)):
            for end in range(start + 1, min(start + 4, len(span)) + 1):
                contexts[span[start:end]].append(
                    (
                        span[start - 1 : start] or object(),
                        span[end : end + 1] or object(),
                    )
                )
    lexicon = {row.word for row in expected.table("han_words")}
    total_chars = sum(map(len, han_spans))
    for word, neighbours in contexts.items():
        if len(word) > 1 and (n := len(neighbours)) >= 5 and word not in lexicon:
            max_freq_product = max(
                len(contexts[word[:i]]) * len(contexts[word[i:]])
                for i in range(1, len(word))
            )
            entropies = [
                -sum(k / n * math.log(k / n) for k in Counter(chars).values())
                for chars in zip(*neighbours)
            ]
            if (
                round(math.log(n * total_chars / max_freq_product), 6) >= 3
                and round(min(entropies), 6) >= 1
            ):
                rows.append(
                    (word, n, math.log(n * total_chars / max_freq_product), *entropies)
                )
    assert_same_rows(run(reviews.discover_han_words), rows)
