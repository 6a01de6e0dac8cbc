import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.frames import create_df
from tests.llm.samples import edge_case_rows, create_documents_df
from textlens.llm import language_id, queries
from textlens.llm.character_ngrams import NUM_BUCKETS, NgramCounter, SparseRows
from textlens.llm.language_id import OneVsOneClassifier, LanguageModel
from textlens.llm.linear_svm import fit_svm

LABELLED_SCHEMA = "lang string, text string"

# Synthetic languages: three that differ by a single syllable, and one unrelated language.
SYLLABLES = {
    "north": "ka lo mi su te ra ni po ve du øy",
    "south": "ka lo mi su te ra ni po ve du ão",
    "west": "ka lo mi su te ra ni po ve du wh",
    "far": "жи ши ку ды ля",
}


def generate_labelled_texts(languages, seeds, num_words=60):
    def generate_text(language, rng):
        return " ".join(
            "".join(rng.choices(SYLLABLES[language].split(), k=3))
            for _ in range(num_words)
        )

    return [
        (language, generate_text(language, random.Random(f"{language}{seed}")))
        for language in languages
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        create_df(
            spark, generate_labelled_texts(SYLLABLES, range(30)), LABELLED_SCHEMA
        ),
        texts_per_language=20,
    )


def test_vector_weights_are_square_roots_of_ngram_frequencies():
    texts = ["Abba, ab9 ÉTÉ!", "", "12 -- 😀", "a", "漢字 𝐀b"]
    vectors = NgramCounter().vectors(pa.array(texts))
    for text, weights in zip(texts, np.split(vectors.weights, vectors.offsets[1:-1])):
        words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
        counts = Counter(
            word[i : i + n]
            for word in words
            for n in range(1, 5)
            for i in range(len(word) - n + 1)
        )
        del counts[" "]
        np.testing.assert_allclose(
            sorted(weights**2),
            sorted(n / counts.total() for n in counts.values()),
            rtol=1e-5,
        )


def test_svm_matches_gradient_descent():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(40, 5)) / 3
    labels = np.sign(features[:, 0] + rng.normal(size=40) / 5).astype(int)
    weights = np.zeros(5)
    for _ in range(2_000):
        weights -= 0.02 * (
            weights
            - 2 * (labels * np.maximum(0, 1 - labels * (features @ weights))) @ features
        )
    rows = SparseRows(np.arange(41) * 5, np.tile(np.arange(5), 40), features.ravel())
    np.testing.assert_allclose(fit_svm(rows, labels, 1.0)[:5], weights, atol=0.01)


def test_one_vs_one_ranks_by_votes_then_probability_then_class_order():
    weights = np.zeros((3, NUM_BUCKETS))
    weights[:, :3] = [[-0.2, 0.8, 0.0], [0.9, -0.6, 0.0], [0.4, 0.2, 0.0]]
    predictions, probabilities = OneVsOneClassifier("abc", weights).decide(
        SparseRows(np.arange(4), np.arange(3), np.ones(3))
    )
    assert predictions.tolist() == [1, 2, 0] and probabilities == pytest.approx(
        [0.6, 0.4, 0.5]
    )


def test_similar_languages_share_a_family_and_are_classified_correctly(spark, model):
    assert [classifier.classes for classifier in model.languages] == [
        ["far"],
        ["north", "south", "west"],
    ]
    assert [
        len(classifier.normals) for classifier in (model.families, *model.languages)
    ] == [2, 0, 3]
    predictions = model.predict(
        create_df(
            spark, generate_labelled_texts(SYLLABLES, range(100, 125)), LABELLED_SCHEMA
        )
    ).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.5 for row in predictions)


def test_fit_ignores_duplicates_row_order_and_invalid_rows(spark, model):
    rows = generate_labelled_texts(SYLLABLES, range(30))
    noisy_rows = [
        *rows[::-1],
        *rows[:3] * 200,
        (None, "kalomi"),
        ("digits", "123"),
        ("north", None),
    ]
    refit_model = LanguageModel.fit(
        create_df(spark, noisy_rows, LABELLED_SCHEMA).repartition(5),
        texts_per_language=20,
    )
    assert np.array_equal(refit_model.families.normals, model.families.normals)
    assert np.array_equal(refit_model.languages[1].normals, model.languages[1].normals)


def test_predict_handles_edge_case_rows(spark, model):
    ((_, prefix),), ((_, suffix),) = generate_labelled_texts(
        ["north"], [0], 3_000
    ), generate_labelled_texts(["far"], [0], 200_000)
    rows = [*edge_case_rows(), (50, "42 + 7!"), (51, f"{prefix} {suffix}")]
    predictions = model.predict(
        create_documents_df(spark, rows, "score", "lang")
    ).collect()
    assert [(row.doc_id, row.text, row.lang) for row in predictions] == [
        (*row, "mine") for row in rows
    ]
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.family, row.lang_pred, row.score) == (None, "und", 0)
    assert predictions[-1].lang_pred == "far"


@pytest.mark.parametrize(
    ("examples", "wanted"), [([], ("und", 0.0)), ([("en", "word")], ("en", 1.0))]
)
def test_fewer_than_two_languages(spark, examples, wanted):
    model = LanguageModel.fit(create_df(spark, examples, LABELLED_SCHEMA))
    assert model.predict(create_documents_df(spark, [(1, "text")])).select(
        "lang_pred", "score"
    ).collect() == [wanted]
    assert model.predict(create_documents_df(spark, [])).isEmpty()


def test_too_many_languages_raises_instead_of_dropping_any(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MOST_MACHINES", 2)
    with pytest.raises(ValueError, match="machines"):
        LanguageModel.fit(
            create_df(spark, generate_labelled_texts(SYLLABLES, [0]), LABELLED_SCHEMA)
        )


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, corpus, tmp_path
):
    table = pq.read_table(f"{corpus}/documents.parquet")
    true_labels = dict(zip(table["doc_id"].to_pylist(), table["lang"].to_pylist()))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    masked_labels = pa.array(
        "hidden" if doc_id in held_out_ids else language
        for doc_id, language in true_labels.items()
    )
    pq.write_table(
        table.drop_columns("lang").append_column("lang", masked_labels),
        tmp_path / "documents.parquet",
    )
    rows = queries.identify_languages(spark, str(tmp_path)).collect()
    assert (
        len(rows) == len(true_labels)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    non_alpha_ids = {
        row["doc_id"]
        for row in table.to_pylist()
        if not any(map(str.isalpha, row["text"] or ""))
    }
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == non_alpha_ids
    eval_rows = [
        row
        for row in rows
        if row.doc_id in held_out_ids - non_alpha_ids and true_labels[row.doc_id]
    ]
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in eval_rows]) >= 0.95
    )
    assert all(row.lang_pred != "hidden" for row in rows)
