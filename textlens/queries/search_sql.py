"""DuckDB reference SQL for the search queries that do not require a matrix decomposition."""

from textlens.queries.corpus_sql import ANALYSED_CORPUS

RESOLVED_TERMS = f"""{ANALYSED_CORPUS}
SELECT DISTINCT request_id, phrase, term_id, corpus_count
FROM search_log LEFT JOIN vocabulary ON term = phrase WHERE kind IN ('similar_terms', 'docs_for_term')
"""

RESOLVED_TITLES = f"""{ANALYSED_CORPUS}
SELECT request_id, doc_id, title, term_ids, weights
FROM (SELECT DISTINCT request_id, phrase FROM search_log WHERE kind = 'similar_docs') JOIN matrix ON title = phrase
"""

QUERY_VECTORS = f"""{ANALYSED_CORPUS},
requests AS (SELECT DISTINCT request_id, terms FROM search_log WHERE kind = 'docs_for_query'),
vectors AS (
    SELECT request_id, list(term_id ORDER BY term_id) AS term_ids, list(idf ORDER BY term_id) AS weights
    FROM (SELECT request_id, unnest(list_distinct(terms)) AS term FROM requests) JOIN vocabulary USING (term)
    GROUP BY request_id
)
SELECT request_id, coalesce(term_ids, []) AS term_ids, coalesce(weights, []) AS weights
FROM requests LEFT JOIN vectors USING (request_id)
"""

KEYWORD_HITS = f"""{ANALYSED_CORPUS},
asked AS (SELECT probe_id, unnest(list_distinct(terms)) AS term FROM saved_probes WHERE kind = 'docs_for_query'),
scores AS (
    SELECT probe_id, doc_id, count(*)::INT AS matched, sum(idf * weight) AS score
    FROM asked JOIN vocabulary USING (term) JOIN cells USING (term) GROUP BY ALL
)
SELECT probe_id, row_number() OVER (PARTITION BY probe_id ORDER BY round(score, 6) DESC, doc_id DESC)::INT AS rank,
       doc_id, matched, score
FROM scores QUALIFY rank <= 10
"""
