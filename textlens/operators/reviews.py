"""Parse raw ``<rating> <text>`` lines into a labelled review dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, md5, regexp_extract, when

from textlens.functions import sampling
from textlens.operators.ranking import TOP_N, top_n
from textlens.sources.lines import is_single_line

# Ratings used for training. A 4 is excluded because it is neither clearly positive nor clearly negative.
NEGATIVE_RATINGS = (1, 2, 3)
POSITIVE_RATING = 5
RATINGS = (*NEGATIVE_RATINGS, POSITIVE_RATING)

NEGATIVE = "negative"
POSITIVE = "positive"

# \s matches only ASCII whitespace, so an ideographic space is not a field delimiter.
_FIRST_FIELD = r"\A\S*+"
_TWO_FIELDS = r"\A\S*+\s++(\S++)\s*+\z"
_TWO_OR_MORE_FIELDS = r"(?s)\A\S*+\s++(.*\S)"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate raw lines and return ``review_id, line, copies``. The ID is the line's MD5 hash."""
    line_counts = (
        lines.filter(is_single_line(col("line")))
        .groupBy("line")
        .agg(count("*").alias("copies"))
    )
    return line_counts.select(review_id(), "line", "copies")


def review_id() -> Column:
    """Return the review key, the MD5 hash of the raw ``line``."""
    return md5("line").alias("review_id")


def is_well_formed(strict: bool = True) -> Column:
    """Check that ``line`` has exactly two fields, or at least two if ``strict`` is false."""
    return col("line").rlike(_TWO_FIELDS if strict else _TWO_OR_MORE_FIELDS)


def parse_rated_lines(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Replace ``line`` with an unvalidated ``rating`` string and ``text``, dropping malformed lines.

    Strict mode expects reviews without whitespace. Pass ``strict=False`` for space-delimited languages
    to treat everything after the rating as the text.
    """
    text = regexp_extract("line", _TWO_FIELDS if strict else _TWO_OR_MORE_FIELDS, 1)
    return (
        lines.filter(is_well_formed(strict))
        .withColumns({"rating": _rating_field(), "text": text})
        .drop("line")
    )


def polarity(rating: Column) -> Column:
    """Map a rating in :data:`RATINGS` to its sentiment label."""
    return when(rating == POSITIVE_RATING, POSITIVE).otherwise(NEGATIVE)


def select_by_rating(parsed: DataFrame) -> DataFrame:
    """Keep rows whose rating string exactly matches one of :data:`RATINGS`, and add their ``polarity``."""
    rating = col("rating").try_cast("int")
    return parsed.filter(col("rating").isin(*map(str, RATINGS))).select(
        *parsed.drop("rating", "text").columns,
        rating.alias("rating"),
        polarity(rating).alias("polarity"),
        "text",
    )


def labelled_reviews(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Return ``review_id, rating, polarity, text`` for each distinct valid line."""
    return select_by_rating(
        parse_rated_lines(distinct_lines(lines).drop("copies"), strict)
    )


def rating_set_sizes(labelled: DataFrame) -> DataFrame:
    """Return the rating distribution as ``rating, polarity, reviews, share``, one row for each of the few ratings."""
    rating_counts = labelled.groupBy("rating", "polarity").agg(
        count("*").alias("reviews")
    )
    return rating_counts.withColumn(
        "share", col("reviews") / F.sum("reviews").over(Window.partitionBy())
    )


def film_reviews(lines: DataFrame) -> DataFrame:
    """Return ``film_id, rating, polarity, text`` for the distinct valid lines of each non-null ``film_id``."""
    film_lines = lines.filter(col("film_id").isNotNull() & is_single_line(col("line")))
    return select_by_rating(
        parse_rated_lines(film_lines.select("film_id", "line").distinct())
    )


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Return ``post_id, film_id, text`` for unrated reviews, dropping redelivered duplicates."""
    return posts.select("post_id", "film_id", "text").distinct()


def split(
    df: DataFrame,
    key: str = "review_id",
    seed: int = 0,
    train_fraction: float = sampling.TRAIN_FRACTION,
) -> DataFrame:
    """Add a sampling hash (``draw``) and a train/test label (``side``), deterministic for a given key and seed."""
    hashed = df.withColumn("draw", sampling.sample_hash(col(key), seed))
    return hashed.withColumn("side", sampling.side(col("draw"), train_fraction))


def sample_reviews(reviews: DataFrame, n: int = TOP_N) -> DataFrame:
    """Sample ``n`` reviews per polarity, numbered by ``slot``. IDs are hashes, so taking the lowest is unbiased."""
    return top_n(reviews, ["polarity"], ["review_id"], n).withColumnRenamed(
        "rank", "slot"
    )


def ingestion_report(lines: DataFrame) -> DataFrame:
    """Count the rows ``delivered`` per ``film_id``, broken down by ingestion outcome."""
    line, rating = col("line"), _rating_field()
    outcome = (
        when(~is_single_line(line), "missing")
        .when(~is_well_formed(), "malformed")
        .when(rating.isin(*map(str, NEGATIVE_RATINGS)), NEGATIVE)
        .when(rating == str(POSITIVE_RATING), POSITIVE)
        .otherwise("other_rating")
    )
    copies = col("copies")
    is_missing = col("outcome") == "missing"
    deduplicated_outcomes = ("malformed", "other_rating", NEGATIVE, POSITIVE)
    return (
        lines.groupBy("film_id", "line")
        .agg(count("*").alias("copies"))
        .withColumn("outcome", outcome)
        .groupBy("film_id")
        .agg(
            F.sum(copies).alias("delivered"),
            F.sum(when(is_missing, copies).otherwise(0)).alias("missing"),
            F.sum(when(is_missing, 0).otherwise(copies - 1)).alias("repeats"),
            *[
                count_if(col("outcome") == name).alias(name)
                for name in deduplicated_outcomes
            ],
        )
    )


def _rating_field() -> Column:
    return regexp_extract("line", _FIRST_FIELD, 0)
