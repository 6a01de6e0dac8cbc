"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic test data."""

import math
import re
import zlib
from itertools import groupby, product

import pyarrow.parquet as pq
import pytest

from tests.frames import create_df
from tests.llm.samples import edge_case_rows, create_documents_df, prose
from textlens.llm import queries
from textlens.llm.deobfuscation import Deobfuscator, readings
from textlens.llm.toxicity import ToxicityModel

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("idiot", "loser", "stupid", "fool")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            f"{prose(n, 30)} {INSULTS[n // 5 % 4] if n % 5 == 0 else 'good'} {prose(-n, 9)}",
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows]
    near_duplicates = [
        (n, f"{prose(999, 60)} harmless idiot {prose(998, 60)} {n}")
        for n in range(1000, 1040)
    ]
    labels += [
        *((n, 1) for n, _ in near_duplicates),
        (0, 0),
        (1, None),
        (None, 1),
        (5000, 1),
    ]
    documents_df = create_documents_df(
        spark, [*rows, *near_duplicates, (None, None), (2, "")], "toxic", "words"
    )
    return ToxicityModel.fit(documents_df, create_df(spark, labels, LABEL_SCHEMA))


@pytest.mark.parametrize(
    "written, meant",
    [
        ("You 1D10T!!", "you idiot!!"),
        ("the 1o$3r, $tup!d f00l", "the loser, stupid fool"),
        ("the i d i o t, the l.o.s.e.r.", "the idiot, the loser."),
        ("is a s t u p 1 d f-o-o-l", "is a stupid fool"),
        ("stuuuupid foooool iddiot", "stupid fool idiot"),
        ("id*ot st_upid", "idiot stupid"),
        ("a good fool paid $15 in 2024!", "a good fool paid $15 in 2024!"),
    ],
)
def test_restores_obfuscated_text(model, written, meant):
    assert Deobfuscator(model.character_costs).restore(written) == meant


def test_detects_obfuscated_insults_at_any_position(spark, model):
    toxic_texts = [f"{prose(7000, 5000)} 1d1ot", "l o s e r", f"STUUUPID {prose(7001)}"]
    clean_texts = [
        prose(7002, 5000),
        "a harmless foolproof text",
        prose(999, 60),
        "1" * 5000 + "a" + "a1" * 5000,
    ]
    actual = model.score(
        create_documents_df(spark, enumerate(toxic_texts + clean_texts))
    ).collect()
    assert [row.predicted for row in actual] == [1] * len(toxic_texts) + [0] * len(
        clean_texts
    )


@pytest.mark.parametrize(
    "stretch",
    ["1d10t", "l.o.$.3.r", "f**l", "g00oood", "s t u p ! d", "b4c3d1", "|1!l"],
)
def test_viterbi_finds_minimum_cost_path(model, stretch):
    ngram_costs = model.character_costs.reshape([48] * 4).astype(float)

    def compute_path_cost(path):
        words = re.findall("[a-z]+", "".join(candidate for candidate, _ in path))
        padded_words = (
            [0, 0, 0, *(ord(letter) - ord("a") + 1 for letter in word), 0]
            for word in words
        )
        lm_cost = sum(
            ngram_costs[tuple(word[i : i + 4])]
            for word in padded_words
            for i in range(len(word) - 3)
        )
        return lm_cost + sum(channel_cost for _, channel_cost in path)

    best_path = min(
        product(*(readings(char, len(list(run))) for char, run in groupby(stretch))),
        key=compute_path_cost,
    )
    assert Deobfuscator(model.character_costs).decode(stretch) == "".join(
        candidate for candidate, _ in best_path
    )


def test_score_is_noisy_or_of_marker_weights(spark, either_route, model):
    marker_weights = dict(model.markers.collect())
    deobfuscator = Deobfuscator(model.character_costs)
    texts = [
        None,
        "idiot idiot",
        "idiot idiot",
        "f00l, l o s e r",
        *(prose(n, 30) for n in range(100)),
    ]
    word_sets = [
        set(re.findall("[a-z]+", deobfuscator.restore(text or ""))) for text in texts
    ]
    actual = sorted(
        model.score(
            create_documents_df(spark, enumerate(texts), "word", "text_id", "score")
        ).collect()
    )
    expected = [
        1 - math.prod(1 - marker_weights.get(word, 0) for word in words)
        for words in word_sets
    ]
    assert [row.score for row in actual] == pytest.approx(
        expected
    ) and marker_weights.keys() >= set(INSULTS)


def test_scores_edge_case_rows(spark, model):
    rows = edge_case_rows()
    actual = model.score(create_documents_df(spark, rows, "score", "row")).collect()
    assert [(row.doc_id, row.text, row.row, row.predicted) for row in actual] == [
        (*row, "mine", 0) for row in rows
    ]
    assert all(row.score == 0 for row in actual if not row.text)


def test_handles_empty_training_set(spark):
    empty_df = create_documents_df(spark, [])
    untrained_model = ToxicityModel.fit(empty_df, create_df(spark, [], LABEL_SCHEMA))
    assert untrained_model.score(empty_df).collect() == []
    assert (
        untrained_model.score(create_documents_df(spark, [(1, "1d10t")])).first().score
        == 0
    )


def test_held_out_precision_and_recall(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    label_rows = pq.read_table(data_dir / "labels.parquet").to_pylist()
    labels = {row["doc_id"]: row["toxic"] for row in label_rows}
    actual = queries.score_toxicity(spark, str(data_dir)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in actual
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in actual
    )
    held_out = {
        row.doc_id: row.predicted
        for row in actual
        if row.held_out and row.doc_id in labels
    }
    assert not held_out.keys() & {
        row.doc_id for row in queries.training_labels(spark, str(data_dir)).collect()
    }

    flagged_labels = [
        labels[doc_id] for doc_id, predicted in held_out.items() if predicted
    ]
    assert sum(flagged_labels) >= 0.95 * len(flagged_labels)
    assert sum(flagged_labels) >= 0.9 * sum(labels[doc_id] for doc_id in held_out)
    # Recall is higher on prose: some low-quality documents are labelled toxic but no longer contain the toxic words.
    is_prose = {row["doc_id"]: row["quality"] for row in label_rows}
    toxic_prose_preds = [
        predicted
        for doc_id, predicted in held_out.items()
        if labels[doc_id] and is_prose[doc_id]
    ]
    assert sum(toxic_prose_preds) >= 0.95 * len(toxic_prose_preds)
