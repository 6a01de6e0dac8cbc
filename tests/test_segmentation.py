import itertools
import math
import random

import pytest

from tests import brute_force
from tests.frames import create_df
from textlens.operators.segmentation import Segmenter


def segment_texts(spark, dictionary, texts, smart=False):
    segmenter = Segmenter(
        create_df(spark, [(word,) for word in dictionary], "word string"), smart=smart
    )
    texts_df = create_df(spark, list(enumerate(texts)), "id int, text string")
    return [row.words for row in sorted(segmenter.segment(texts_df, ["id"]).collect())]


def test_longest_match(spark, either_route):
    dictionary = ["数据分析", "数据", "分析", "有用", " 很有", "k数", None, ""]
    texts = ["Spark数据分析很有用，数据", "数据分，析", None, "！😀"]
    expected_words = [
        ["spark", "数据分析", "很", "有用", "数据"],
        ["数据", "分", "析"],
        [],
        [],
    ]
    assert segment_texts(spark, dictionary, texts) == expected_words


def test_smart_mode_prefers_balanced_word_lengths(spark):
    dictionary = ["研究", "研究生", "生命"]
    assert segment_texts(spark, dictionary, ["研究生命"]) == [["研究生", "命"]]
    assert segment_texts(spark, dictionary, ["研究生命"], smart=True) == [
        ["研究", "生命"]
    ]


@pytest.mark.parametrize("smart", [False, True])
def test_handles_empty_dictionary_and_null_or_empty_texts(spark, either_route, smart):
    assert segment_texts(spark, [], ["好看", None, ""], smart) == [["好", "看"], [], []]


@pytest.mark.parametrize("smart", [False, True])
def test_random_texts_match_brute_force(spark, either_route, smart):
    rng = random.Random(0)
    dictionary = [
        "".join(rng.choices("一二三𠀀々", k=rng.randint(1, 6))) for _ in range(120)
    ]
    texts = [
        "".join(rng.choices("一二三𠀀々" * 6 + "İA1， 😀", k=rng.randrange(80)))
        for _ in range(400)
    ]
    segment = brute_force.segmenter(dictionary)
    strategy = brute_force.best_cut if smart else brute_force.longest_match
    assert segment_texts(spark, dictionary, texts, smart) == [
        segment(text, strategy) for text in texts
    ]


def test_smart_mode_finds_optimal_segmentation(spark):
    rng = random.Random(1)
    dictionary = {"".join(rng.choices("一二", k=rng.randint(2, 5))) for _ in range(14)}
    texts = ["".join(chars) for chars in itertools.product("一二", repeat=9)]

    def iter_segmentations(text):
        if not text:
            yield []
        for n in range(1, len(text) + 1):
            if n == 1 or text[:n] in dictionary:
                yield from ([text[:n], *rest] for rest in iter_segmentations(text[n:]))

    def score_segmentation(words):
        return -len(words), math.prod(map(len, words)), list(map(len, words))

    assert segment_texts(spark, dictionary, texts, smart=True) == [
        max(iter_segmentations(text), key=score_segmentation) for text in texts
    ]
