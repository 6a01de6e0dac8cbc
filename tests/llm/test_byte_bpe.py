import base64
from hashlib import sha256
from itertools import pairwise

import pytest
import tiktoken
from pyspark.sql.functions import lit, unhex
from tokenizers import pre_tokenizers

from tests.compare import assert_same_rows
from tests.frames import create_df
from tests.llm.samples import edge_case_rows, create_documents_df
from textlens.llm import queries
from textlens.llm.byte_bpe import ByteLevelCodec, bytes_to_unicode, tokenizer_from_ranks
from textlens.llm.tokenizing import BYTE_LEVEL_PATTERN


@pytest.fixture(scope="module")
def ranks(vocabularies):
    lines = (vocabularies / "byte_bpe_multi_50k.tiktoken").read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def by_rank(ranks):
    return tiktoken.Encoding(
        "test", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer(ranks):
    return tokenizer_from_ranks(ranks)


@pytest.fixture(scope="module")
def codec(spark, tokenizer):
    return ByteLevelCodec(spark, tokenizer)


def test_bytes_to_unicode_matches_byte_level_alphabet():
    assert sorted(bytes_to_unicode().values()) == sorted(
        pre_tokenizers.ByteLevel.alphabet()
    )
    assert (bytes_to_unicode()[ord(" ")], bytes_to_unicode()[ord("a")]) == ("Ġ", "a")


def test_ids_offsets_and_round_trip_for_edge_case_rows(
    spark, codec, tokenizer, by_rank
):
    rows = edge_case_rows()
    encoded_df = create_documents_df(spark, rows, "ids").withColumn(
        "ids", codec.encode("text")
    )
    results = encoded_df.select(
        "text", "ids", codec.encode_with_offsets("text"), codec.decode("ids")
    ).collect()
    assert len(results) == len(rows)
    for text, ids, spans, decoded in results:
        assert ids == spans.ids == by_rank.encode_ordinary(text or "")
        assert (
            list(zip(spans.starts, spans.ends)) == tokenizer.encode(text or "").offsets
        )
        assert decoded == (text or "")


def test_round_trip_counts_characters_and_split_tokens(spark, codec, tokenizer):
    rows = [*edge_case_rows(), (90, "𝐀 😀𠀀"), (91, None)]
    results = (
        create_documents_df(spark, rows)
        .select("text", codec.round_trip("text"))
        .collect()
    )
    for text, stats in results:
        spans = tokenizer.encode(text or "").offsets
        assert stats.n_chars == len(text or "")
        assert stats.n_split_tokens == sum(
            start < end for (_, end), (start, _) in pairwise(spans)
        )
    assert len(results) == len(rows) and any(
        stats.n_split_tokens for _, stats in results
    )


def test_decode_handles_split_characters_and_invalid_ids(spark, codec, ranks):
    emoji_ids = [ranks[bytes([byte])] for byte in "😀".encode()]
    id_lists = [emoji_ids, emoji_ids[:3], [ranks[b"a"], -1, None, 10**6], [], None]
    df = create_df(spark, [(ids,) for ids in id_lists], "ids array<int>")
    results = df.select(codec.decode("ids"), codec.decode_bytes("ids")).collect()
    assert [text for text, _ in results] == [
        "😀",
        "\ufffd",
        "a\ufffd\ufffd\ufffd",
        "",
        "",
    ]
    assert results[1][1] == "😀".encode()[:3]


def test_handles_empty_input_and_invalid_utf8(spark, codec):
    assert (
        create_documents_df(spark, [])
        .select(codec.decode(codec.encode("text")))
        .collect()
        == []
    )
    # Deliberately invalid UTF-8.
    corrupt_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert (
        corrupt_df.select(codec.decode(codec.encode("text"))).first()[0] == "a\ufffdb"
    )


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError):
        tokenizer_from_ranks({b"a": 0})


def test_query_matches_tiktoken(spark, corpus, corpus_texts, by_rank):
    def expected_row(doc_id, text):
        ids = by_rank.encode_ordinary(text)
        digests = (
            sha256(content.encode()).hexdigest()
            for content in (",".join(map(str, ids)), text)
        )
        n_split_tokens = sum(
            token[0] & 0xC0 == 0x80 for token in by_rank.decode_tokens_bytes(ids)
        )
        return doc_id, len(ids), *digests, len(text), n_split_tokens

    assert_same_rows(
        queries.encode_and_decode(spark, corpus).collect(),
        [expected_row(*item) for item in corpus_texts.items()],
    )
