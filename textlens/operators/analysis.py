"""Text analysis: tokenisation, lemmatisation and term extraction.

Document transformations replace the ``text`` column and pass other columns through. If the measured size
of the lexicon and stop list is small enough, they are broadcast to avoid a shuffle. Otherwise documents are
exploded to one row per token and joined to them, with the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    first,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from textlens.functions import english
from textlens.functions.text import (
    MIN_TERM_LENGTH,
    is_term,
    lower_case,
    tokenize_by_sentence,
    tokens,
    strip_possessive,
)
from textlens.operators import lookup
from textlens.operators.joins import lookup_join
from textlens.runtime import (
    broadcast_if_small,
    get_broadcast_limit,
    checkpoint,
    measure_size,
    get_worker_broadcast_limit,
)

DOC_KEY = ("doc_id",)

# A stop list up to this size is inlined in the query plan and applied without exploding documents.
_INLINE_STOP_LIST_BYTES = 100_000

# Approximate memory use of a Python dict of short words, as a multiple of their measured size.
_DICTIONARY_OVERHEAD = 4


def tokenize_sentences(documents: DataFrame) -> DataFrame:
    """Return one row per sentence with at least one token, with a zero-based ``sentence_no`` and its ``tokens``."""
    return documents.select(
        "*",
        posexplode(tokenize_by_sentence(col("text"))).alias("sentence_no", "tokens"),
    ).drop("text")


def normalize_terms(documents: DataFrame) -> DataFrame:
    """Return lower-cased alphabetic tokens of three or more characters as ``terms``, and the number ``dropped``."""
    return (
        documents.withColumn("tokens", tokens(col("text")))
        .withColumn("terms", transform(F.filter("tokens", is_term), lower_case))
        .withColumn("dropped", (size("tokens") - size("terms")).cast("bigint"))
        .drop("text", "tokens")
    )


def lemmatize(
    documents: DataFrame, lexicon: DataFrame, key: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Return the ``lemmas`` of each document, one per token, falling back to the token if it is not in the lexicon."""
    if _fits_in_worker_memory(lexicon):
        lemmas = documents.sparkSession.sparkContext.broadcast(
            _lemma_dictionary(lexicon)
        )
        return lookup.convert_tokens(
            _tokenize_documents(documents, key),
            "text",
            lambda t: _lemmatize_token(t, lemmas.value),
            "lemmas",
        )
    layout = _TokenLayout(documents, key)
    return layout.gather(
        lemmatize_tokens(layout.rows(), lexicon),
        _collect_in_order(col("lemma")).alias("lemmas"),
    )


def lemmatize_tokens(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Replace the ``token`` column with its ``lemma``, using the same rules as :func:`lemmatize`."""
    joined = _join_lexicon(df, checkpoint(most_frequent_lemmas(lexicon)))
    return joined.withColumn("lemma", coalesce("lemma", "token")).drop("token", "form")


def with_term(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add the index ``term`` of each ``lemma``: null if it is too short, non-alphabetic, or a stop word."""
    return _StopList(stop_words, case_sensitive=True).add_term(df)


def remove_stop_words(
    documents: DataFrame,
    stop_words: DataFrame,
    key: Sequence[str] = DOC_KEY,
    *,
    case_sensitive: bool = True,
) -> DataFrame:
    """Return the ``tokens`` of each document without stop words, and the number ``removed``."""
    tokenized = documents.withColumn("text", tokens(col("text"))).withColumn(
        "before", size("text")
    )
    words_df = stop_words.select("word").dropna()
    if measure_size(words_df).bytes <= min(
        _INLINE_STOP_LIST_BYTES, get_broadcast_limit(documents.sparkSession)
    ):
        stop_list = words_df.toArrow()["word"].to_pylist()
        remover = StopWordsRemover(
            inputCol="text", outputCol="tokens", stopWords=stop_list, locale="en_US"
        )
        filtered = (
            remover.setCaseSensitive(case_sensitive).transform(tokenized).drop("text")
        )
    else:
        layout = _TokenLayout(tokenized, key)
        token_rows = _StopList(words_df, case_sensitive).remove_from(
            layout.rows(col("text")), col("token")
        )
        filtered = layout.gather(
            token_rows, _collect_in_order(col("token")).alias("tokens")
        )
    return filtered.withColumn(
        "removed", (col("before") - size("tokens")).cast("bigint")
    ).drop("before")


def filter_min_terms(documents: DataFrame, min_terms: int = 2) -> DataFrame:
    """Keep documents whose ``terms`` array has at least ``min_terms`` elements, including duplicates."""
    return documents.filter(size("terms") >= min_terms)


def count_terms(documents: DataFrame) -> DataFrame:
    """Replace a precomputed ``terms`` array with ``bag`` and ``length`` columns, as in :meth:`Analyzer.bags`."""
    return lookup.count_tokens(documents, "terms", lambda term: term)


class Analyzer:
    """Converts text to index terms: tokenise, lemmatise, drop short, non-alphabetic and stop words, lower-case.

    :param lexicon: ``form, lemma, freq`` rows. A form with several lemmas maps to the most frequent one.
    :param stop_words: ``word`` rows.
    :param case_sensitive: match stop words before lower-casing, so that capitalised names are kept.
    :param guess_english: apply English spelling rules to tokens missing from the lexicon.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        stop_words: DataFrame,
        *,
        case_sensitive: bool = True,
        guess_english: bool = False,
    ):
        self._to_term = None
        if _fits_in_worker_memory(lexicon, stop_words):
            self._to_term = _make_term_converter(
                lexicon, stop_words, case_sensitive, guess_english
            )
            return
        self._stop_list = _StopList(stop_words, case_sensitive)
        self._guess_english = guess_english
        # Apply the term filters once per lexicon entry, so that most tokens can skip them.
        lexicon_terms = self._stop_list.add_term(most_frequent_lemmas(lexicon))
        self._listed_terms = checkpoint(lexicon_terms.select("form", "term"))

    def terms(self, documents: DataFrame, key: Sequence[str] = DOC_KEY) -> DataFrame:
        """Return one row per document with its ``terms`` in order, including duplicates. The array may be empty."""
        if self._to_term:
            return lookup.convert_tokens(
                _tokenize_documents(documents, key), "text", self._to_term, "terms"
            )
        layout = _TokenLayout(documents, key)
        return layout.gather(
            self._term_rows(layout), _collect_in_order(col("term")).alias("terms")
        )

    def bags(self, documents: DataFrame, key: Sequence[str] = DOC_KEY) -> DataFrame:
        """Return one row per document with a ``bag`` of distinct ``(term, tf)`` pairs and its ``length`` in terms."""
        if self._to_term:
            return lookup.count_tokens(
                _tokenize_documents(documents, key), "text", self._to_term
            )
        layout = _TokenLayout(documents, key)
        return layout.gather_bags(self._term_rows(layout))

    def _term_rows(self, layout: _TokenLayout) -> DataFrame:
        token = col("token")
        fallback = col("guess")
        is_unmatched = col("form").isNull()
        token_rows = _join_lexicon(layout.rows(), self._listed_terms).filter(
            is_unmatched | col("term").isNotNull()
        )
        with_fallback = token_rows.withColumn(
            "guess",
            when(
                is_unmatched,
                english.guess_lemma(token) if self._guess_english else token,
            ),
        )
        term = coalesce("term", when(is_term(fallback), lower_case(fallback)))
        return self._stop_list.remove_from(with_fallback, fallback).withColumn(
            "term", term
        )


class _TokenLayout:
    """Explodes documents into token rows and aggregates them back to one row per document.

    Each document starts with a header row at position 0, whose token is null. The header preserves
    documents without tokens and is the only row that holds the pass-through column values.
    """

    def __init__(self, documents: DataFrame, key: Sequence[str]):
        self._documents = documents
        self._key = list(key)
        self._carried = [
            name for name in documents.columns if name not in (*key, "text")
        ]

    def rows(self, token_list: Column | None = None) -> DataFrame:
        token_list = (
            tokens(col("text")) if token_list is None else coalesce(token_list, array())
        )
        exploded = self._documents.repartition(*self._key).select(
            *self._key,
            *self._carried,
            posexplode(concat(array(lit(None).cast("string")), token_list)).alias(
                "position", "token"
            ),
        )
        return exploded.withColumns(
            {name: when(col("position") == 0, col(name)) for name in self._carried}
        )

    def gather(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        passthrough_cols = [
            first(name, ignorenulls=True).alias(name) for name in self._carried
        ]
        return df.groupBy(*self._key).agg(*passthrough_cols, *aggregates)

    def gather_bags(self, df: DataFrame) -> DataFrame:
        counts = df.groupBy(*self._key, *self._carried, "term").agg(
            count("term").alias("tf")
        )
        entry = when(col("term").isNotNull(), struct("term", "tf"))
        return self.gather(
            counts, collect_list(entry).alias("bag"), F.sum("tf").alias("length")
        )


class _StopList:
    """A stop word lookup table for joins, broadcast if it is small enough."""

    def __init__(self, stop_words: DataFrame, case_sensitive: bool):
        self._case_sensitive = case_sensitive
        self._entries = broadcast_if_small(
            stop_words.select(self._fold(col("word")).alias("stop_word")).distinct()
        )

    def remove_from(self, df: DataFrame, word: Column) -> DataFrame:
        return df.join(self._entries, self._fold(word) == col("stop_word"), "left_anti")

    def add_term(self, df: DataFrame) -> DataFrame:
        lemma = col("lemma")
        joined = df.join(self._entries, self._fold(lemma) == col("stop_word"), "left")
        is_valid_term = col("stop_word").isNull() & is_term(lemma)
        return joined.withColumn("term", when(is_valid_term, lower_case(lemma))).drop(
            "stop_word"
        )

    def _fold(self, word: Column) -> Column:
        return word if self._case_sensitive else lower_case(word)


def lemma_priority() -> Column:
    """Return the sort key for a form's lexicon rows: ``freq`` descending with nulls last, then ``lemma``."""
    return struct(
        col("freq").isNull().alias("uncounted"),
        bitwise_not("freq").alias("rarity"),
        "lemma",
    )


def most_frequent_lemmas(lexicon: DataFrame) -> DataFrame:
    valid_entries = lexicon.dropna(subset=["form", "lemma"])
    return valid_entries.groupBy("form").agg(
        F.min(lemma_priority())["lemma"].alias("lemma")
    )


def _fits_in_worker_memory(
    lexicon: DataFrame, stop_words: DataFrame | None = None
) -> bool:
    entries = lexicon.select("form", "lemma")
    if stop_words is not None:
        entries = entries.union(stop_words.select("word", lit("")))
    return measure_size(
        entries
    ).bytes * _DICTIONARY_OVERHEAD < get_worker_broadcast_limit(lexicon.sparkSession)


def _lemma_dictionary(lexicon: DataFrame) -> dict[str, str]:
    return dict(zip(*most_frequent_lemmas(lexicon).toArrow().to_pydict().values()))


def _tokenize_documents(documents: DataFrame, key: Sequence[str]) -> DataFrame:
    return documents.select(
        *key, *documents.drop(*key, "text").columns, tokens(col("text")).alias("text")
    )


def _lemmatize_token(
    token: str, lemmas: Mapping[str, str], fallback: Callable[[str], str] = str
) -> str:
    stem = token[:-2] if token.endswith(("'s", "’s")) else token
    lemma = lemmas.get(stem.lower())
    return fallback(stem) if lemma is None else lemma


def _make_term_converter(
    lexicon: DataFrame, stop_words: DataFrame, case_sensitive: bool, guess_english: bool
) -> lookup.TokenConverter:
    fold_case = str if case_sensitive else str.lower
    fallback = english.guess_base_form if guess_english else str
    stop_list = {
        fold_case(word)
        for word in stop_words.select("word").toArrow()["word"].drop_null().to_pylist()
    }
    broadcast_lookups = lexicon.sparkSession.sparkContext.broadcast(
        (_lemma_dictionary(lexicon), stop_list)
    )

    def to_term(token: str) -> str | None:
        lemmas, stop_word_set = broadcast_lookups.value
        lemma = _lemmatize_token(token, lemmas, fallback)
        is_valid_term = (
            len(lemma) >= MIN_TERM_LENGTH
            and lemma.isalpha()
            and fold_case(lemma) not in stop_word_set
        )
        return lemma.lower() if is_valid_term else None

    return to_term


def _join_lexicon(df: DataFrame, forms: DataFrame) -> DataFrame:
    stems = df.withColumn("token", strip_possessive(col("token")))
    keyed_tokens = stems.withColumn("_sought", lower_case(col("token")))
    keyed_forms = forms.withColumn("_sought", col("form"))
    return lookup_join(keyed_tokens, keyed_forms, "_sought", "left", costly=True).drop(
        "_sought"
    )


def _collect_in_order(value: Column) -> Column:
    """Collect the non-null values of a document's token rows into an array ordered by position."""
    indexed_value = when(value.isNotNull(), struct("position", value.alias("value")))
    return sort_array(collect_list(indexed_value))["value"]
