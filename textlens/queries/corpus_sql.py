"""DuckDB SQL reference implementations of the corpus queries."""

TOKENS = (
    r"regexp_extract_all(coalesce(text, ''), '[\p{L}\p{Nd}]+(?:[-''’][\p{L}\p{Nd}]+)*')"
)


def unicode_lower(value: str) -> str:
    """Build SQL for full Unicode lowercasing, as DuckDB's ``lower`` mishandles dotted capital I and final sigma."""
    return rf"lower(regexp_replace(replace({value}, 'İ', 'i' || chr(775)), '(\p{{L}})Σ($|\P{{L}})', '\1ς\2', 'g'))"


def _is_term(value: str) -> str:
    return rf"length({value}) > 2 AND regexp_full_match({value}, '\p{{L}}+')"


ANALYSED_CORPUS = f"""
WITH token_lists AS (SELECT doc_id, {TOKENS} AS tokens FROM corpus_docs),
tokens AS (SELECT doc_id, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token FROM token_lists),
lexicon AS (
    SELECT form, first(lemma ORDER BY freq DESC NULLS LAST, lemma) AS lemma
    FROM lemma_forms WHERE lemma IS NOT NULL GROUP BY form
),
stems AS (SELECT doc_id, place, regexp_replace(token, '[''’]s$', '') AS stem FROM tokens),
lemmas AS (
    SELECT doc_id, place, coalesce(lemma, stem) AS lemma FROM stems LEFT JOIN lexicon ON form = {unicode_lower("stem")}
),
terms AS (
    SELECT doc_id, place, {unicode_lower("lemma")} AS term
    FROM lemmas ANTI JOIN stop_words ON word = lemma WHERE {_is_term("lemma")}
),
analysed AS (
    SELECT doc_id, title, added_at, coalesce(list(term ORDER BY place) FILTER (term IS NOT NULL), []) AS terms
    FROM corpus_docs LEFT JOIN terms USING (doc_id) GROUP BY doc_id, title, added_at
),
kept AS (FROM analysed WHERE len(terms) > 1),
bags AS (SELECT doc_id, term, count(*) AS tf FROM terms SEMI JOIN kept USING (doc_id) GROUP BY ALL),
term_totals AS (SELECT term, sum(tf)::BIGINT AS corpus_count, count(*) AS doc_freq FROM bags GROUP BY term),
ranked_terms AS (
    SELECT (row_number() OVER (ORDER BY corpus_count DESC, term) - 1)::INT AS term_id, *,
           ln(((SELECT count(*) FROM kept) + 1) / (doc_freq + 1)) AS idf
    FROM term_totals
),
vocabulary AS (FROM ranked_terms WHERE term_id < 20000),
cells AS (SELECT doc_id, term_id, term, tf, tf * idf AS weight FROM bags JOIN vocabulary USING (term)),
matrix AS (
    SELECT doc_id, title, len(terms) AS length, coalesce(term_ids, []) AS term_ids, coalesce(counts, []) AS counts,
           coalesce(weights, []) AS weights
    FROM kept LEFT JOIN (
        SELECT doc_id, list(term_id ORDER BY term_id) AS term_ids, list(tf ORDER BY term_id) AS counts,
               list(weight ORDER BY term_id) AS weights
        FROM cells GROUP BY doc_id
    ) USING (doc_id)
)
"""

SENTENCE_TOKENS = rf"""
WITH split AS (SELECT doc_id, regexp_split_to_array(text, '\n|[.!?][ \t-\r]') AS parts FROM corpus_docs),
parts AS (SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS text FROM split),
sentences AS (SELECT doc_id, place, {TOKENS} AS tokens FROM parts)
SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY place) - 1)::INT AS sentence_no, tokens
FROM sentences WHERE len(tokens) > 0
"""

NORMALIZED_TERMS = f"""
SELECT doc_id, [{unicode_lower("token")} FOR token IN tokens IF {_is_term("token")}] AS terms,
       len(list_filter(tokens, lambda token: NOT ({_is_term("token")}))) AS dropped
FROM (SELECT doc_id, {TOKENS} AS tokens FROM documents)
"""

LEMMA_LISTS = f"""{ANALYSED_CORPUS}
SELECT doc_id, coalesce(list(lemma ORDER BY place) FILTER (lemma IS NOT NULL), []) AS lemmas
FROM corpus_docs LEFT JOIN lemmas USING (doc_id) GROUP BY doc_id
"""

TOKENS_WITHOUT_STOP_WORDS = f"""{ANALYSED_CORPUS}
SELECT doc_id, coalesce(list(token ORDER BY place) FILTER (token IS NOT NULL AND word IS NULL), []) AS tokens,
       count(word) AS removed
FROM corpus_docs LEFT JOIN tokens USING (doc_id) LEFT JOIN (SELECT DISTINCT word FROM stop_words) ON word = token
GROUP BY doc_id
"""

TERM_LISTS = f"{ANALYSED_CORPUS} SELECT doc_id, title, terms FROM analysed"

MATRIX_TERM_LISTS = f"{ANALYSED_CORPUS} SELECT doc_id, title, terms FROM kept"

DOCUMENT_COUNTS = f"""{ANALYSED_CORPUS}
SELECT count(*) AS analysed, count(*) FILTER (len(terms) = 0) AS without_terms,
       count(*) FILTER (len(terms) = 1) AS one_term, count(*) FILTER (len(terms) > 1) AS kept,
       (SELECT coalesce(sum(tf), 0)::BIGINT FROM bags) AS occurrences,
       (SELECT count(*) FROM term_totals) AS distinct_terms
FROM analysed
"""

ROW_NUMBERS = f"{ANALYSED_CORPUS} SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS row_id, title FROM kept"

VOCABULARY = f"{ANALYSED_CORPUS} SELECT term_id, term, corpus_count FROM vocabulary"

IDF_WEIGHTS = f"{ANALYSED_CORPUS} SELECT term_id, term, doc_freq, idf FROM vocabulary"

TERM_COUNTS = f"""{ANALYSED_CORPUS}
SELECT doc_id, term_ids, counts, (length - coalesce(list_sum(counts), 0))::BIGINT AS ignored FROM matrix
"""

MATRIX_CELLS = f"{ANALYSED_CORPUS} SELECT doc_id, term_id, term, tf, weight FROM cells"

MATRIX_ROWS = f"{ANALYSED_CORPUS} SELECT doc_id, title, term_ids, weights FROM matrix"

DOCUMENT_KEYWORDS = f"""{ANALYSED_CORPUS}
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 6) DESC, term_id)::INT AS rank,
       term, weight
FROM cells WHERE weight > 0 QUALIFY rank <= 10
"""

VOCABULARY_COVERAGE = f"""{ANALYSED_CORPUS},
first_terms AS (SELECT doc_id, min(term_id) AS first_term FROM bags JOIN ranked_terms USING (term) GROUP BY doc_id)
SELECT vocab_size, count(term) AS terms, coalesce(sum(corpus_count), 0)::BIGINT AS covered,
       sum(corpus_count) / (SELECT sum(tf) FROM bags) AS coverage, coalesce(sum(doc_freq), 0)::BIGINT AS cells,
       (SELECT count(*) FROM first_terms WHERE first_term >= vocab_size) AS empty_docs
FROM (SELECT unnest([20, 200, 2000, 20000, 200000]) AS vocab_size) LEFT JOIN ranked_terms ON term_id < vocab_size
GROUP BY vocab_size
"""

LABELLED_ROWS = f"""{ANALYSED_CORPUS},
current_topics AS (
    SELECT doc_id, first(topic ORDER BY labelled_at DESC NULLS LAST, topic) AS topic
    FROM doc_topics WHERE topic IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, topic, term_ids, weights FROM matrix JOIN current_topics USING (doc_id)
"""

ABBREVIATIONS = r"""
WITH written AS (
    SELECT unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+(?:[-''’][\p{L}\p{Nd}]+)*\.?')) AS token FROM corpus_docs
),
counts AS (
    SELECT rtrim(token, '.') AS word, count(*) AS occurrences, count(*) FILTER (token LIKE '%.') AS dotted
    FROM written GROUP BY ALL
),
usual AS (SELECT sum(dotted) / sum(occurrences) AS p FROM counts HAVING p > 0 AND p < 1)
SELECT counts.*,
       2 * (dotted * ln(0.99 / p) + (occurrences - dotted) * ln(0.01 / (1 - p))) * exp(-length(word)) AS score
FROM counts, usual WHERE regexp_full_match(word, '\p{L}+') AND round(score, 6) >= 0.3
"""
