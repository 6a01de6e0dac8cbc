"""Tests for abbreviation detection and suffix rules, using synthetic sentences and words."""

import pytest

from tests import brute_force
from tests.compare import assert_same_rows
from tests.frames import create_df
from textlens import cli
from textlens.operators import analysis, sentences
from textlens.operators.inflection import SuffixRules, infer_missing_entries
from textlens.plans import language
from textlens.sources.store import Store
from textlens.sources.tables import SCHEMAS

TEXT_SCHEMA = "doc_id bigint, text string"


def test_learned_abbreviation_is_not_a_sentence_boundary(spark, tmp_path):
    documents = create_df(
        spark,
        [(1, " Ask Dr. Lee about this later today.  Then leave!\nDr. Lee agreed")],
        TEXT_SCHEMA,
    )
    rows = [
        (0, 1, "Ask Dr. Lee about this later today.", 7),
        (1, 38, "Then leave!", 2),
        (2, 50, "Dr. Lee agreed", 3),
    ]
    assert_same_rows(
        language.split_corpus(documents, str(tmp_path)).drop("doc_id").collect(), rows
    )
    assert [
        row[:3] for row in Store(spark, str(tmp_path)).read("abbreviations").collect()
    ] == [("Dr", 2, 2)]


def test_abbreviations_match_whole_tokens_case_sensitively(spark, either_route):
    texts = [
        *(
            None,
            "",
            " .! \n",
            "Dr.",
            "Dr.\nLee",
            "Dr. \r\n Lee",
            "Dr.. Lee Dr! Lee Dr . Lee",
        ),
        "dr. a ex-Dr. b ex--Dr. c 3Dr. d _Dr. e 😀𝐀. Dr. Dr. f. \x0b g",
        "One more. Dr. Who? " * 3_000,
    ]
    abbreviations = ["Dr", "𝐀"]
    documents = create_df(spark, enumerate(texts), TEXT_SCHEMA)
    abbreviations_df = create_df(spark, zip(abbreviations), "word string")
    sentences_df = sentences.split_sentences(documents, abbreviations_df)
    rows = [
        (doc, *row)
        for doc, text in enumerate(texts)
        for row in brute_force.split_sentences(text, abbreviations)
    ]
    assert_same_rows(sentences_df.collect(), rows)

    masked = dict(
        sentences.mask_abbreviation_periods(documents, abbreviations_df).collect()
    )
    for doc, text in enumerate(texts):
        assert brute_force.tokenize_sentences(masked[doc]) == [
            brute_force.tokens(row[3]) for row in rows if row[0] == doc
        ]
        assert masked[doc] is text is None or masked[doc].replace(
            ".", " "
        ) == text.replace(".", " ")


def test_tag_positions_are_remapped_to_merged_sentences(spark):
    documents = create_df(
        spark, [(1, "Ask Dr. Lee or Dr. Wu. Then go"), (2, None)], TEXT_SCHEMA
    )
    masked = sentences.mask_abbreviation_periods(
        documents, create_df(spark, [("Dr",)], "word string")
    )
    valid_tags = [
        (1, 0, 1, "Dr"),
        (1, 1, 0, "Lee"),
        (1, 2, 0, "Wu"),
        (1, 3, 1, "go"),
        (1, 3, 1, "go"),
    ]
    invalid_tags = [
        (1, 0, 2, "Lee"),
        (1, 1, -1, "Dr"),
        (1, None, 0, "Ask"),
        (1, 0, None, "Ask"),
        (2, 0, 0, "a"),
    ]
    tags = create_df(
        spark,
        valid_tags + invalid_tags,
        "doc_id bigint, sentence_no int, position int, token string",
    )
    expected_rows = [
        (1, 0, 1, "Dr"),
        (1, 0, 2, "Lee"),
        (1, 0, 5, "Wu"),
        (1, 1, 1, "go"),
        (1, 1, 1, "go"),
    ]
    assert_same_rows(
        sentences.remap_tag_positions(tags, documents, masked).collect(), expected_rows
    )


@pytest.mark.parametrize("text", [None, "no full stop", "a. b. c."])
def test_learns_no_abbreviations_when_no_or_all_tokens_end_with_period(spark, text):
    assert (
        sentences.learn_abbreviations(
            create_df(spark, [(1, text)], TEXT_SCHEMA)
        ).collect()
        == []
    )


def test_longest_matching_suffix_rule_takes_precedence(spark, either_route):
    pairs = "cats cat,dogs dog,pens pen,ponies pony,cities city,glass glass,boss boss,went go,sun sun,fun fun"
    rules = SuffixRules.fit(
        create_df(spark, map(str.split, pairs.split(",")), "word string, lemma string")
    )
    expected_lemmas = {
        "hats": "hat",
        "lilies": "lily",
        "moss": "moss",
        "bent": "bent",
        "s": "s",
        "ies": "ie",
        "": "",
    }
    assert (
        dict(
            rules.predict(
                create_df(spark, zip(expected_lemmas), "word string")
            ).collect()
        )
        == expected_lemmas
    )


def test_supplemented_lexicon_lemmatizes_unseen_words(spark, tmp_path):
    stems = [f"{first}o{last}" for first in "bdfgk" for last in "mnprt"]
    rows = [
        (stem + suffix, stem, "verb", 1) for stem in stems for suffix in ("", "ing")
    ]
    lexicon = create_df(spark, rows, SCHEMAS["lemma_forms"])
    documents = create_df(spark, [(1, "Zapping's boming x1")], TEXT_SCHEMA)
    language.predict_lemmas(documents, lexicon, None, str(tmp_path))
    store = Store(spark, str(tmp_path))
    supplemented = lexicon.union(store.read("supplement"))
    assert analysis.lemmatize(documents, supplemented).first().lemmas == [
        "zapp",
        "bom",
        "x1",
    ]
    assert store.read("accuracy").filter("side = 'test'").first()[2:] == (1.0, 0.5)


def test_inferred_lemmas_do_not_change_which_tokens_are_filtered(spark, either_route):
    rows = [(f"{stem}s", stem, "noun", 1) for stem in ("cat", "dog", "pen")]
    documents = create_df(
        spark, [(1, "Thus Hats, cats and ors, thems"), (2, None)], TEXT_SCHEMA
    )
    stop_words = create_df(spark, zip(["Thus", "them", None]), "word string")
    entries = infer_missing_entries(
        documents, create_df(spark, rows, SCHEMAS["lemma_forms"]), stop_words
    )
    assert entries.collect() == [("hats", "hat", None, 1)]


@pytest.mark.parametrize(
    ("text", "terms"), [("Hats hat cats", ["cat", "hat"]), (None, [])]
)
def test_guessed_matrix_and_tag_words_commands(spark, tmp_path, text, terms):
    documents, lexicon, matrix, tagged = (
        str(tmp_path / name) for name in ("documents", "lexicon", "matrix", "tagged")
    )
    create_df(spark, [(1, text)], TEXT_SCHEMA).write.parquet(documents)
    rows = [(f"{stem}s", stem, "noun", 1) for stem in ("cat", "dog")]
    create_df(spark, rows, SCHEMAS["lemma_forms"]).write.parquet(lexicon)
    cli.main(["guessed-matrix", documents, lexicon, matrix])
    assert (
        sorted(row.term for row in Store(spark, matrix).read("vocabulary").collect())
        == terms
    )
    cli.main(["tag-words", documents, lexicon, tagged])
    assert [
        row.token for row in sorted(Store(spark, tagged).read("tokens").collect())
    ] == brute_force.tokens(text)
