"""DuckDB SQL reference implementations of the rating model queries."""

from textlens.queries.reviews_sql import HASHED_REVIEWS

RATING_PREDICTIONS = f"""{HASHED_REVIEWS},
class_sizes AS (SELECT rating, count(*) AS size FROM reviews WHERE side = 'train' GROUP BY rating),
priors AS (SELECT rating, ln((size + 1) / sum(size + 1) OVER ()) AS log_prior FROM class_sizes),
class_weights AS (
    SELECT rating, bucket, sum(weight) AS weight FROM features WHERE side = 'train' GROUP BY ALL
    UNION ALL
    SELECT rating, -1, 0 FROM priors
),
model AS (
    SELECT rating, bucket, log_prior, ln((weight + 1) / (sum(weight) OVER (PARTITION BY rating) + 1048576)) AS log_theta
    FROM class_weights JOIN priors USING (rating)
),
classes AS (SELECT rating, log_prior, log_theta AS unseen FROM model WHERE bucket = -1),
thetas AS (
    SELECT rating, bucket, coalesce(log_theta, unseen) AS log_theta
    FROM (FROM classes, (SELECT DISTINCT bucket FROM buckets)) LEFT JOIN model USING (rating, bucket)
),
evidence AS (
    SELECT text_id, rating, sum(tf * log_theta) AS raw,
           sum(tf * coalesce(idf, ln((SELECT count(*) FROM reviews) + 1)) * log_theta) AS weighted
    FROM text_counts JOIN thetas USING (bucket) LEFT JOIN bucket_weights USING (bucket) GROUP BY text_id, rating
),
class_scores AS (
    SELECT text_id, rating, log_prior + coalesce(raw, 0) AS raw, log_prior + coalesce(weighted, 0) AS weighted
    FROM (FROM classes, (SELECT text_id FROM texts)) LEFT JOIN evidence USING (text_id, rating)
),
verdicts AS (
    SELECT text_id, first(rating ORDER BY raw DESC, rating) AS raw_rating, max(raw) AS raw_score,
           first(rating ORDER BY weighted DESC, rating) AS weighted_rating, max(weighted) AS weighted_score
    FROM class_scores GROUP BY text_id
),
scored_reviews AS (
    SELECT review_id, side, rating, weighted_rating AS predicted, weighted_score AS score
    FROM reviews LEFT JOIN verdicts ON text_id = md5(text)
),
scored_posts AS (FROM posts LEFT JOIN verdicts ON text_id IS NOT DISTINCT FROM md5(text))
"""

RATING_MODEL = (
    f"{RATING_PREDICTIONS} SELECT rating, bucket, log_prior, log_theta FROM model"
)

HOLDOUT_PREDICTIONS = f"""{RATING_PREDICTIONS}
SELECT review_id, rating, predicted, score FROM scored_reviews WHERE side = 'test'
"""

ACCURACY_BY_SPLIT = f"""{RATING_PREDICTIONS}
SELECT side, count(*) AS total, count(*) FILTER (predicted = rating) AS correct, correct / total AS accuracy
FROM scored_reviews GROUP BY side
"""

HOLDOUT_ACCURACY = f"""{RATING_PREDICTIONS}
SELECT count(*) FILTER (side = 'train') AS train_rows, count(*) FILTER (side = 'test') AS test_rows,
       count(*) FILTER (side = 'test' AND predicted = rating) AS correct, correct / nullif(test_rows, 0) AS accuracy
FROM scored_reviews
"""

CONFUSION_COUNTS = f"""{RATING_PREDICTIONS},
pairs AS (
    SELECT rating, predicted, count(review_id) AS reviews
    FROM (FROM (SELECT unnest([1, 2, 3, 5]) AS rating), (SELECT unnest([1, 2, 3, 5]) AS predicted))
    LEFT JOIN (FROM scored_reviews WHERE side = 'test') USING (rating, predicted) GROUP BY ALL
)
SELECT *, reviews / nullif(sum(reviews) OVER (PARTITION BY rating), 0) AS share_of_rating,
       reviews / nullif(sum(reviews) OVER (PARTITION BY predicted), 0) AS share_of_predicted
FROM pairs
"""

POST_RATINGS = f"""{RATING_PREDICTIONS}
SELECT post_id, film_id, raw_rating AS predicted, raw_score AS score FROM scored_posts
"""

WEIGHTED_POST_RATINGS = f"""{RATING_PREDICTIONS}
SELECT post_id, film_id, weighted_rating AS predicted, weighted_score AS score FROM scored_posts
"""

FILM_SENTIMENT = f"""{RATING_PREDICTIONS},
opinions AS (
    SELECT film_id, true AS given, rating = '5' AS positive FROM film_reviews
    UNION ALL
    SELECT film_id, false, raw_rating = 5 FROM scored_posts WHERE film_id IS NOT NULL
)
SELECT film_id, count(*) FILTER (given) AS rated, count(*) FILTER (given AND positive) AS rated_positive,
       count(*) FILTER (NOT given) AS unrated, count(*) FILTER (NOT given AND positive) AS unrated_positive,
       count(*) FILTER (positive) / count(*) AS positive_share
FROM opinions GROUP BY film_id
"""

INDICATIVE_WORDS = f"""{RATING_PREDICTIONS},
candidates AS (SELECT DISTINCT word FROM words JOIN reviews ON text_id = md5(text) WHERE side = 'train'),
margins AS (
    SELECT own.rating, own.bucket, min(own.log_theta - rival.log_theta) AS margin
    FROM thetas own JOIN thetas rival ON own.bucket = rival.bucket AND own.rating <> rival.rating GROUP BY ALL
)
SELECT rating, row_number() OVER (PARTITION BY rating ORDER BY round(margin, 6) DESC, word)::INT AS rank,
       word, bucket, margin
FROM candidates JOIN buckets USING (word) JOIN margins USING (bucket) QUALIFY rank <= 10
"""
