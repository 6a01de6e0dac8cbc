"""Check that each query with a SQL equivalent returns the same rows as that SQL run in DuckDB."""

import pytest

from tests.compare import assert_same_rows
from textlens.queries import (
    concepts,
    concepts_sql,
    corpus,
    corpus_sql,
    ratings,
    ratings_sql,
    reviews,
    reviews_sql,
    search,
    search_sql,
    streams,
    streams_sql,
    wiki,
    wiki_sql,
)

SQL_BY_QUERY = {
    wiki.scan_wiki_pages: wiki_sql.PAGE_BLOCKS,
    corpus.tokenize_sentences: corpus_sql.SENTENCE_TOKENS,
    corpus.learn_abbreviations: corpus_sql.ABBREVIATIONS,
    corpus.lemmatize: corpus_sql.LEMMA_LISTS,
    corpus.normalize_terms: corpus_sql.NORMALIZED_TERMS,
    corpus.remove_stop_words: corpus_sql.TOKENS_WITHOUT_STOP_WORDS,
    corpus.documents_to_terms: corpus_sql.TERM_LISTS,
    corpus.filter_min_terms: corpus_sql.MATRIX_TERM_LISTS,
    corpus.count_documents: corpus_sql.DOCUMENT_COUNTS,
    corpus.assign_doc_ids: corpus_sql.ROW_NUMBERS,
    corpus.build_vocabulary: corpus_sql.VOCABULARY,
    corpus.fit_idf: corpus_sql.IDF_WEIGHTS,
    corpus.term_counts: corpus_sql.TERM_COUNTS,
    corpus.tfidf_cells: corpus_sql.MATRIX_CELLS,
    corpus.document_term_matrix: corpus_sql.MATRIX_ROWS,
    corpus.top_keywords: corpus_sql.DOCUMENT_KEYWORDS,
    corpus.vocabulary_coverage: corpus_sql.VOCABULARY_COVERAGE,
    corpus.attach_labels: corpus_sql.LABELLED_ROWS,
    concepts.normalize_rows: concepts_sql.UNIT_VECTORS,
    search.lookup_terms: search_sql.RESOLVED_TERMS,
    search.lookup_documents: search_sql.RESOLVED_TITLES,
    search.query_vectors: search_sql.QUERY_VECTORS,
    search.keyword_search: search_sql.KEYWORD_HITS,
    reviews.scan_text_lines: reviews_sql.ALL_LINES,
    reviews.distinct_lines: reviews_sql.DISTINCT_LINES,
    reviews.parse_rated_lines: reviews_sql.RATED_LINES,
    reviews.select_by_rating: reviews_sql.LABELLED_REVIEWS,
    reviews.rating_set_sizes: reviews_sql.RATING_SET_SIZES,
    reviews.review_intake_report: reviews_sql.INGESTION_COUNTS,
    reviews.train_test_split: reviews_sql.REVIEW_SPLITS,
    reviews.segment_words: reviews_sql.POST_WORDS,
    reviews.hashed_term_counts: reviews_sql.BUCKET_COUNTS,
    reviews.review_tfidf: reviews_sql.BUCKET_WEIGHTS,
    reviews.review_idf_min_df: reviews_sql.COMMON_BUCKET_IDF,
    reviews.film_keywords: reviews_sql.FILM_KEYWORDS,
    ratings.train_naive_bayes: ratings_sql.RATING_MODEL,
    ratings.predict_holdout: ratings_sql.HOLDOUT_PREDICTIONS,
    ratings.accuracy_by_side: ratings_sql.ACCURACY_BY_SPLIT,
    ratings.holdout_confusion: ratings_sql.CONFUSION_COUNTS,
    ratings.review_classifier: ratings_sql.HOLDOUT_ACCURACY,
    ratings.classify_reviews: ratings_sql.POST_RATINGS,
    ratings.classify_weighted_texts: ratings_sql.WEIGHTED_POST_RATINGS,
    ratings.film_sentiment: ratings_sql.FILM_SENTIMENT,
    ratings.indicative_words: ratings_sql.INDICATIVE_WORDS,
    streams.stream_review_intake: streams_sql.FIRST_SEEN_REVIEWS,
    streams.stream_naive_bayes: ratings_sql.RATING_MODEL,
    streams.stream_classify_reviews: streams_sql.ARRIVED_POST_RATINGS,
    streams.stream_film_sentiment: streams_sql.DAILY_FILM_SENTIMENT,
    streams.stream_vocabulary: streams_sql.DATED_VOCABULARY,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(run, sql, query):
    assert_same_rows(run(query), sql(SQL_BY_QUERY[query]))
