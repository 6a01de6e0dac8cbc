"""Shared helpers for batch jobs: input path validation and text analyzer setup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, split

from textlens.functions import english
from textlens.operators.analysis import Analyzer
from textlens.sources import filesystem
from textlens.sources.lines import read_words


class UsageError(ValueError):
    """Raised when a job is started without a required input."""


def require_path(spark: SparkSession, path: str | None, description: str) -> str:
    """Validate that an input path exists, so that a job fails before doing any work or writing output."""
    if not path or not filesystem.exists(spark, path):
        raise UsageError(
            f"usage: give the path of {description}; {path!r} does not exist"
        )
    return path


def load_stop_words(
    spark: SparkSession, stop_word_file: str | None = None
) -> DataFrame:
    """Load ``word`` rows from a file with one stop word per line, defaulting to the English stop list."""
    if stop_word_file is not None:
        return read_words(
            spark, require_path(spark, stop_word_file, "a stop-word file")
        )
    default_words = split(lit(" ".join(english.stop_words())), " ")
    return spark.range(0, 1, numPartitions=1).select(
        explode(default_words).alias("word")
    )


def load_analyzer(
    spark: SparkSession,
    stop_word_file: str | None = None,
    lexicon: DataFrame | None = None,
) -> Analyzer:
    """Build an analyzer from a one-word-per-line stop list and a lexicon. Each defaults to English if omitted."""
    stop_words = load_stop_words(spark, stop_word_file)
    one_row = spark.range(0, 1, numPartitions=1)
    if lexicon is not None:
        return Analyzer(lexicon, stop_words)
    placeholder_lexicon = one_row.selectExpr(
        "string(null) AS form", "string(null) AS lemma", "bigint(null) AS freq"
    )
    return Analyzer(placeholder_lexicon, stop_words, guess_english=True)
