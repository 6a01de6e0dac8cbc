"""Test that word-by-word encoding exactly matches the tokenizers library's output for the full text."""

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tests.llm.samples import EDGE_CASE_TEXTS, prose
from textlens.llm import tokenizing
from textlens.llm.tokenizing import Encoder

TRICKY_TEXTS = st.lists(
    st.text("ast'A1.,!é\u0301漢😀  \n\n\t\r\x85\xa0\u2003\u3000\x1c", max_size=14),
    max_size=6,
)


def reference_token_ids(tokenizer, texts):
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.fixture(scope="module", params=["word_tokenizer", "byte_tokenizer"])
def pair(request):
    tokenizer = request.getfixturevalue(request.param)
    return tokenizer, Encoder(tokenizer.to_str())


@given(texts=TRICKY_TEXTS)
@example(texts=["\n\n", "1", "a \n\n", "", "b  ", "c"])
@settings(max_examples=400, deadline=None, database=None)
def test_encode_matches_reference_for_mixed_whitespace_and_punctuation(pair, texts):
    tokenizer, encoder = pair
    assert encoder.works_by_word
    assert encoder.encode(
        pa.array(texts, pa.string())
    ).to_pylist() == reference_token_ids(tokenizer, texts)


def test_encode_handles_sliced_arrays_and_cache_collisions_and_overflow(
    pair, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 6000)
    tokenizer = pair[0]
    encoder = Encoder(pair[0].to_str())
    texts = [*EDGE_CASE_TEXTS[1:], *map(prose, range(6))]
    for start in range(len(texts)):
        batch = pa.array(texts)[start : start + 3]
        assert encoder.encode(batch).to_pylist() == reference_token_ids(
            tokenizer, batch.to_pylist()
        )


@pytest.mark.parametrize(
    "part, step",
    [
        ("pre_tokenizer", pre_tokenizers.ByteLevel(add_prefix_space=True)),
        (
            "pre_tokenizer",
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ),
        ("normalizer", normalizers.Strip()),
    ],
)
def test_unsupported_tokenizers_fall_back_to_full_text_encoding(
    byte_tokenizer, part, step
):
    tokenizer = Tokenizer.from_str(byte_tokenizer.to_str())
    setattr(tokenizer, part, step)
    encoder = Encoder(tokenizer.to_str())
    texts = [" one, two.\nthree ", ""]
    assert not encoder.works_by_word
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        tokenizer, texts
    )
