import random

import pytest
from pyspark.sql.functions import col, concat, lit

from tests import brute_force, odd_tables
from tests.frames import create_df
from textlens.functions import english, text
from textlens.operators import analysis
from textlens.operators.analysis import Analyzer
from textlens.plans.inputs import load_analyzer
from textlens.queries.warehouse import QueryContext
from textlens.sources.tables import SCHEMAS


def documents(spark, *texts):
    return create_df(spark, list(enumerate(texts)), "doc_id bigint, text string")


def words(spark, *entries):
    return create_df(spark, [(entry,) for entry in entries], "word string")


def column(df, name):
    return [row[name] for row in df.orderBy("doc_id").collect()]


@pytest.fixture
def lexicon(spark):
    rows = [
        ("mice", "mouse", "noun", 3),
        ("saw", "see", "verb", 9),
        ("saw", "saw", "noun", 2),
        ("leaves", "leave", "verb", 4),
        ("leaves", "leaf", "noun", 4),
        ("leaf", "page", "noun", 1),
        ("paris", "Paris", "noun", None),
        ("paris", None, "noun", 8),
        ("were", "be", "verb", 5),
    ]
    return create_df(spark, rows * 2, SCHEMAS["lemma_forms"])


def test_sentence_tokenization_matches_brute_force_on_random_text(spark):
    rng = random.Random(0)
    alphabet = "ab É9٣-'’_.!? \n\t\x0b\N{NO-BREAK SPACE}\N{COMBINING ACUTE ACCENT}𝐀字"
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(500)
    ] + odd_tables.TEXTS
    actual = column(
        documents(spark, *texts).withColumn(
            "found", text.tokenize_by_sentence(col("text"))
        ),
        "found",
    )
    assert actual == [brute_force.tokenize_sentences(value) for value in texts]


def test_lemmatize_uses_most_frequent_lemma_without_chaining_lookups(
    spark, lexicon, either_route
):
    lemmas = analysis.lemmatize(
        documents(spark, "MICE saw paris's Leaves, Unknown’s", None), lexicon
    )
    assert column(lemmas, "lemmas") == [
        ["mouse", "see", "Paris", "leaf", "Unknown"],
        [],
    ]


@pytest.mark.parametrize(
    ("case_sensitive", "kept"), [(True, ["The", "cat", "of"]), (False, ["cat", "of"])]
)
def test_stop_word_removal(spark, either_route, case_sensitive, kept):
    stop_words = words(spark, "the", "the", "of ", "", None)
    docs_df = documents(spark, "The cat of the", "the", None)
    result = analysis.remove_stop_words(
        docs_df, stop_words, case_sensitive=case_sensitive
    )
    assert sorted(map(tuple, result.collect())) == [
        (0, kept, 4 - len(kept)),
        (1, [], 1),
        (2, [], 0),
    ]


def test_terms_and_bags_are_consistent_and_preserve_other_columns(
    spark, lexicon, either_route
):
    analyzer = Analyzer(lexicon, words(spark, "the", "see", "see", None))
    docs_df = documents(
        spark, "The mice saw the mp3 mice-like mice in Paris", "were the", None
    )
    docs_df = docs_df.withColumn("title", concat(lit("doc "), "doc_id"))
    assert column(analyzer.terms(docs_df), "terms") == [
        ["the", "mouse", "mouse", "paris"],
        [],
        [],
    ]
    bags = [
        (row.title, dict(row.bag), row.length)
        for row in analyzer.bags(docs_df).orderBy("doc_id").collect()
    ]
    assert bags == [
        ("doc 0", {"the": 1, "mouse": 2, "paris": 1}, 4),
        ("doc 1", {}, 0),
        ("doc 2", {}, 0),
    ]


def test_case_insensitive_stop_words(spark, lexicon, either_route):
    analyzer = Analyzer(lexicon, words(spark, "the", "PARIS"), case_sensitive=False)
    assert column(analyzer.terms(documents(spark, "The mice of Paris")), "terms") == [
        ["mouse"]
    ]


def test_terms_are_locale_independent(spark, lexicon, either_route):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        terms = Analyzer(lexicon, words(spark)).terms(
            documents(spark, "IRIS IRÍS ΟΔΟΣ")
        )
        assert column(terms, "terms") == [["iris", "irís", "οδος"]]
    finally:
        locale_class.setDefault(original_locale)
    assert "collat" not in terms.schema.json().lower()


def test_english_defaults(spark, either_route):
    assert len(english.stop_words()) == 174
    terms = load_analyzer(spark).terms(
        documents(spark, "The cats and mice. An mp3 of cats!", "it is of the")
    )
    assert column(terms, "terms") == [["cat", "mouse", "cat"], []]


def test_english_lemmatization_rules(spark):
    pairs = (
        "studies:study carried:carry classes:class boxes:box graphs:graph class:class analysis:analysis virus:virus "
        "running:run stopped:stop called:call related:relate moved:move making:make played:play walking:walk "
        "king:king string:string speed:speed red:red Children:child wrote:write"
    )
    forms, lemmas = zip(*(pair.split(":") for pair in pairs.split()))
    assert column(
        documents(spark, *forms).withColumn("base", english.guess_lemma(col("text"))),
        "base",
    ) == list(lemmas)
    assert tuple(map(english.guess_base_form, forms)) == lemmas


def test_terms_match_reference_without_broadcast(
    spark, tables, expected, nothing_is_broadcast
):
    ctx = QueryContext(spark, tables)
    terms_df = Analyzer(ctx.lexicon, ctx.table("stop_words")).terms(ctx.corpus())
    assert dict(terms_df.collect()) == expected.doc_terms
