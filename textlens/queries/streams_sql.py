"""DuckDB reference SQL for the output of the streaming queries after all input is processed."""

from textlens.queries.corpus_sql import ANALYSED_CORPUS
from textlens.queries.ratings_sql import RATING_PREDICTIONS

FIRST_SEEN_REVIEWS = f"{RATING_PREDICTIONS} SELECT review_id, rating, polarity, text, first_seen FROM reviews"

ARRIVED_POST_RATINGS = f"""{RATING_PREDICTIONS}
SELECT post_id, film_id, received_at, raw_rating AS predicted, raw_score AS score FROM scored_posts
"""

DAILY_FILM_SENTIMENT = f"""{RATING_PREDICTIONS}
SELECT film_id, make_timestamp(epoch_us(posted_at))::DATE AS day, count(*) AS posts,
       count(*) FILTER (raw_rating = 5) AS positive,
       count(*) FILTER (epoch_us(received_at) - epoch_us(posted_at) > 86400000000) AS late,
       avg(raw_rating) AS mean_rating
FROM scored_posts WHERE film_id IS NOT NULL AND posted_at IS NOT NULL GROUP BY ALL
"""

DATED_VOCABULARY = f"""{ANALYSED_CORPUS}
SELECT term_id, term, corpus_count, doc_freq, idf, min(added_at) AS first_added
FROM vocabulary JOIN bags USING (term) JOIN kept USING (doc_id) GROUP BY ALL
"""
