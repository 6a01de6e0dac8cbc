"""DuckDB reference SQL for the review queries."""

from textlens.queries.corpus_sql import unicode_lower


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::HUGEINT * {factor} % 4294967296)"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 1 << bits)} + ({value} >> {32 - bits}))"


_CLEANED_LINES = r"""
WITH RECURSIVE delivered AS (
    SELECT *, coalesce(NOT regexp_matches(line, '[\r\n]'), false) AS is_line,
           regexp_split_to_array(regexp_replace(line, '[ \t\v\f]+$', ''), '[ \t\v\f]+') AS fields
    FROM review_lines
),
lines AS (
    SELECT md5(line) AS review_id, line, fields, count(*) AS copies, min(received_at) AS first_seen
    FROM delivered WHERE is_line GROUP BY line, fields
),
parsed AS (SELECT review_id, fields[1] AS rating, fields[2] AS text, first_seen FROM lines WHERE len(fields) = 2),
reviews AS (
    SELECT review_id, TRY_CAST(rating AS INT) AS rating, if(parsed.rating = '5', 'positive', 'negative') AS polarity,
           text, first_seen, ('0x' || md5('0:' || review_id)[:8])::BIGINT AS draw,
           if(draw / 4294967296 < 0.7, 'train', 'test') AS side
    FROM parsed WHERE parsed.rating IN ('1', '2', '3', '5')
),
film_reviews AS (
    SELECT DISTINCT film_id, line, fields[1] AS rating, fields[2] AS text FROM delivered
    WHERE is_line AND film_id IS NOT NULL AND len(fields) = 2 AND fields[1] IN ('1', '2', '3', '5')
),
posts AS (SELECT DISTINCT * FROM unrated_reviews)
"""

_SCRIPT_RUNS = r"regexp_extract_all(text, '\p{Han}+|(?:[^\P{L}\p{Han}]|\p{Nd})+')"

_SEGMENTED_TEXTS = rf"""{_CLEANED_LINES},
texts AS (
    SELECT md5(text) AS text_id, {_SCRIPT_RUNS} AS runs FROM (SELECT text FROM reviews UNION SELECT text FROM posts)
),
runs AS (SELECT text_id, generate_subscripts(runs, 1) AS run_no, unnest(runs) AS run FROM texts),
ahead AS (
    SELECT text_id, run_no, place, substr(run, place, longest) AS ahead
    FROM (SELECT *, unnest(range(1, length(run) + 1)) AS place FROM runs WHERE regexp_matches(run, '^\p{{Han}}')),
         (SELECT greatest(max(length(word)), 1) AS longest FROM han_words)
),
prefixes AS (SELECT *, unnest([ahead[:n] FOR n IN range(1, length(ahead) + 1)]) AS word FROM ahead),
longest AS MATERIALIZED (
    SELECT text_id, run_no, place, max(word) AS word FROM prefixes
    WHERE length(word) = 1 OR word IN (FROM han_words) GROUP BY text_id, run_no, place
),
cut AS (
    FROM longest WHERE place = 1
    UNION ALL
    SELECT longest.* FROM cut JOIN longest
    ON (longest.text_id = cut.text_id AND longest.run_no = cut.run_no AND longest.place = cut.place + length(cut.word))
),
words AS (
    FROM cut
    UNION ALL
    SELECT text_id, run_no, 1, {unicode_lower("run")} FROM runs WHERE NOT regexp_matches(run, '^\p{{Han}}')
)
"""

# 32-bit MurmurHash3 with seed 42, over little-endian blocks of a word's UTF-8 bytes.
HASHED_REVIEWS = f"""{_SEGMENTED_TEXTS},
encoded AS (
    SELECT word, strlen(word) AS size, regexp_extract_all(hex(encode(word)) || '00000000', '.{{8}}') AS blocks
    FROM (SELECT DISTINCT word FROM words)
),
spread AS (
    SELECT word, size,
           [{_multiply_uint32("('0x' || b[7:8] || b[5:6] || b[3:4] || b[1:2])::BIGINT", 0xCC9E2D51)} FOR b IN blocks] AS ks
    FROM encoded
),
mixed AS (SELECT word, size, [{_multiply_uint32(_rotate_left_uint32("k", 15), 0x1B873593)} FOR k IN ks] AS ks FROM spread),
folded AS (
    SELECT word, xor(xor(ks[-1], size), list_reduce(
        list_prepend(42::HUGEINT, ks[:-2]), lambda h, k: ({_rotate_left_uint32("xor(h, k)", 13)} * 5 + {0xE6546B64}) % 4294967296
    )) AS h
    FROM mixed
),
stirred AS (SELECT word, {_multiply_uint32("xor(h, h >> 16)", 0x85EBCA6B)} AS h FROM folded),
finished AS (SELECT word, {_multiply_uint32("xor(h, h >> 13)", 0xC2B2AE35)} AS h FROM stirred),
buckets AS (SELECT word, (xor(h, h >> 16) % 1048576)::INT AS bucket FROM finished),
text_counts AS (SELECT text_id, bucket, count(*) AS tf FROM words JOIN buckets USING (word) GROUP BY ALL),
counts AS (SELECT reviews.* EXCLUDE (text), bucket, tf FROM reviews JOIN text_counts ON text_id = md5(text)),
bucket_weights AS (
    SELECT bucket, count(*) AS doc_freq, ln(((SELECT count(*) FROM reviews) + 1) / (count(*) + 1)) AS idf
    FROM counts GROUP BY bucket
),
features AS (SELECT counts.*, tf * idf AS weight FROM counts JOIN bucket_weights USING (bucket))
"""

ALL_LINES = f"{_CLEANED_LINES} SELECT line FROM delivered WHERE is_line"

DISTINCT_LINES = f"{_CLEANED_LINES} SELECT review_id, line, copies FROM lines"

RATED_LINES = f"{_CLEANED_LINES} SELECT review_id, rating, text FROM parsed"

LABELLED_REVIEWS = (
    f"{_CLEANED_LINES} SELECT review_id, rating, polarity, text FROM reviews"
)

RATING_SET_SIZES = f"""{_CLEANED_LINES}
SELECT rating, polarity, count(*) AS reviews, count(*) / sum(count(*)) OVER () AS share
FROM reviews GROUP BY rating, polarity
"""

REVIEW_SPLITS = f"{_CLEANED_LINES} SELECT review_id, rating, draw, side FROM reviews"

INGESTION_COUNTS = f"""{_CLEANED_LINES},
outcomes AS (
    SELECT film_id, CASE
        WHEN NOT is_line THEN 'missing'
        WHEN row_number() OVER (PARTITION BY film_id, line) > 1 THEN 'repeat'
        WHEN len(fields) <> 2 THEN 'malformed'
        WHEN fields[1] IN ('1', '2', '3') THEN 'negative'
        WHEN fields[1] = '5' THEN 'positive'
        ELSE 'other' END AS outcome
    FROM delivered
)
SELECT film_id, count(*) AS delivered, count(*) FILTER (outcome = 'missing') AS missing,
       count(*) FILTER (outcome = 'repeat') AS repeats, count(*) FILTER (outcome = 'malformed') AS malformed,
       count(*) FILTER (outcome = 'other') AS other_rating, count(*) FILTER (outcome = 'negative') AS negative,
       count(*) FILTER (outcome = 'positive') AS positive
FROM outcomes GROUP BY film_id
"""

POST_WORDS = f"""{_SEGMENTED_TEXTS}
SELECT post_id, coalesce(list(word ORDER BY run_no, place) FILTER (word IS NOT NULL), []) AS words
FROM posts LEFT JOIN words ON text_id = md5(text) GROUP BY post_id
"""

FILM_KEYWORDS = f"""{_SEGMENTED_TEXTS},
film_words AS (SELECT film_id, word, count(*) AS tf FROM film_reviews JOIN words ON text_id = md5(text) GROUP BY ALL),
weighted AS (
    SELECT *, tf * ln(((SELECT count(DISTINCT film_id) FROM film_words) + 1) / (count(*) OVER (PARTITION BY word) + 1))
           AS weight
    FROM film_words
)
SELECT film_id, row_number() OVER (PARTITION BY film_id ORDER BY round(weight, 6) DESC, word)::INT AS rank,
       word, tf, weight
FROM weighted QUALIFY rank <= 10
"""

BUCKET_COUNTS = f"{HASHED_REVIEWS} SELECT review_id, bucket, tf FROM counts"

BUCKET_WEIGHTS = (
    f"{HASHED_REVIEWS} SELECT review_id, bucket, rating, weight FROM features"
)

COMMON_BUCKET_IDF = f"{HASHED_REVIEWS} SELECT bucket, doc_freq, if(doc_freq >= 5, idf, 0) AS idf FROM bucket_weights"
