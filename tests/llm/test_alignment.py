import hashlib
import re
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tests.compare import assert_same_rows
from tests.llm.samples import edge_case_rows, create_documents_df
from textlens.llm import alignment, queries
from textlens.llm.byte_bpe import bytes_to_unicode
from textlens.llm.lockstep import link_overlapping_tokens
from textlens.llm.sentence_pieces import SentencePieceEncoder

# Synthetic texts covering the space marker and special tokens of tokenizer B (SentencePiece), and extra spaces.
TRICKY_TEXTS = [
    "a ▁ b",
    "<s> and </s> <unk> <0x41>",
    "end ",
    "end  ",
    "  start",
    "a" + " " * 40 + "b",
]


@pytest.fixture(scope="module")
def piece_model(vocabularies):
    return (vocabularies / "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def aligner(spark, byte_tokenizer, piece_model):
    return alignment.TokenAligner(spark, byte_tokenizer, piece_model)


@pytest.fixture(scope="module")
def align(byte_tokenizer, piece_model):
    """Provide a brute-force aligner that maps each byte of a full text to its token in both tokenizations."""
    processor = SentencePieceProcessor(model_proto=piece_model)
    to_byte = {c: byte for byte, c in bytes_to_unicode().items()}

    def piece_to_bytes(piece):
        return (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text):
        prefixed_text = " " + (text or "")
        a, b = byte_tokenizer.encode(
            prefixed_text, add_special_tokens=False
        ).ids, processor.encode(text or "")
        a_bytes = [
            bytes(map(to_byte.get, byte_tokenizer.id_to_token(token_id)))
            for token_id in a
        ]
        b_bytes = [piece_to_bytes(processor.id_to_piece(token_id)) for token_id in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == prefixed_text.encode():
            a = b = a_bytes = b_bytes = []
        byte_links = list(
            zip(
                *(
                    [i for i, token in enumerate(tokens) for _ in token]
                    for tokens in (a_bytes, b_bytes)
                )
            )
        )
        boundaries = sorted(
            set(accumulate(map(len, a_bytes))) & set(accumulate(map(len, b_bytes)))
        )
        groups = (
            "|".join(
                ",".join(map(str, ids[first : last + 1]))
                for ids, first, last in zip((a, b), *endpoints)
            )
            for endpoints in (
                (byte_links[start], byte_links[stop - 1])
                for start, stop in pairwise([0, *boundaries])
            )
        )
        return SimpleNamespace(
            a=a,
            b=b,
            links=sorted(set(byte_links)),
            cuts=boundaries,
            groups=";".join(groups),
        )

    return align_text


def expected_link_scores(alignments):
    pairs_by_doc = [
        [(aligned.a[i], aligned.b[j]) for i, j in aligned.links]
        for aligned in alignments
    ]
    counts = Counter(pair for pairs in pairs_by_doc for pair in pairs)
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            sum(counts[pair] == max_counts[pair[1]] for pair in pairs),
            sum(map(counts.get, pairs)),
        )
        for pairs in pairs_by_doc
    ]


@given(st.lists(st.integers(0, 700), max_size=5), st.floats(0, 1), st.floats(0, 1))
def test_links_only_and_all_overlapping_tokens(lengths, a_prob, b_prob):
    rng = np.random.default_rng(0)
    text_ends = np.cumsum([0, *lengths])
    offsets = np.arange(1, text_ends[-1] + 1)
    a_ends, b_ends = (
        offsets[(rng.random(len(offsets)) < p) | np.isin(offsets, text_ends)]
        for p in (a_prob, b_prob)
    )
    links = link_overlapping_tokens(
        a_ends, b_ends, np.searchsorted(a_ends, text_ends, "right")
    )
    overlaps = sorted(
        set(zip(np.searchsorted(a_ends, offsets), np.searchsorted(b_ends, offsets)))
    )
    assert list(zip(*links)) == [(a, b, a_ends[a] == b_ends[b]) for a, b in overlaps]


def test_per_word_encoding_matches_full_text_encoding(piece_model):
    encoder = SentencePieceEncoder(piece_model)
    reference = SentencePieceProcessor(model_proto=piece_model)
    assert encoder.works_by_word

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.text("the  \n\t.é漢😀1"), min_size=1, max_size=4))
    def check_encoding(texts):
        assert encoder.encode(
            pa.array([f" {text}" for text in texts])
        ).to_pylist() == list(map(reference.encode, texts))

    check_encoding()


def test_query_matches_brute_force(spark, corpus, corpus_texts, align):
    alignments = list(map(align, corpus_texts.values()))
    digests = [
        hashlib.sha256(aligned.groups.encode()).hexdigest() if aligned.groups else ""
        for aligned in alignments
    ]
    expected = [
        (
            doc_id,
            *map(len, (aligned.a, aligned.b, aligned.cuts, aligned.links)),
            *scores,
            digest,
        )
        for doc_id, aligned, scores, digest in zip(
            corpus_texts, alignments, expected_link_scores(alignments), digests
        )
    ]
    assert_same_rows(queries.align_tokenizers(spark, corpus).collect(), expected)


def test_aligns_edge_case_rows_without_truncation(spark, aligner, align):
    rows = [*edge_case_rows(), *enumerate(TRICKY_TEXTS, 100)]
    output_columns = ["a_ids", "b_ids", "links", "cuts", "groups"]
    aligned_df = aligner.align(
        create_documents_df(spark, rows, "links", "row"), output_columns
    )
    expected = [(doc_id, "mine", *vars(align(text)).values()) for doc_id, text in rows]
    assert_same_rows(
        aligned_df.select("doc_id", "row", *output_columns).collect(), expected
    )
    assert [bool(align(text).links) for text in (None, "", " ", *TRICKY_TEXTS[:2])] == [
        False,
        False,
        True,
        False,
        True,
    ]


def test_scoring_counts_duplicate_rows_and_treats_ties_as_best(
    spark, either_route, aligner, align
):
    rows = [
        (1, "the the " * 2_000),
        (1, "the the " * 2_000),
        (None, "漢字 かな"),
        (3, None),
        (4, "unbelievable"),
    ]
    aligned_df = aligner.align(
        create_documents_df(spark, rows, "number", "row", "n_best"),
        ["pairs", "pair_links"],
    )
    scored_df = alignment.score_links(aligned_df).select(
        "doc_id", "number", "row", "n_best", "count_sum"
    )
    expected_scores = expected_link_scores([align(text) for _, text in rows])
    assert_same_rows(
        scored_df.collect(),
        [
            (doc_id, "mine", "mine", *scores)
            for (doc_id, _), scores in zip(rows, expected_scores)
        ],
    )


def test_counts_pairs_by_token_id(spark, aligner, align):
    reference = align("one one unbelievable")
    aligned_df = aligner.align(
        create_documents_df(spark, [(1, "one one unbelievable")]),
        ["pairs", "pair_links"],
    )
    counts_df = (
        alignment.count_pairs(aligned_df)
        .filter(col("is_best"))
        .select("a_id", "b_id", "count")
    )
    expected_counts = Counter(
        (reference.a[i], reference.b[j]) for i, j in reference.links
    )
    assert_same_rows(
        counts_df.collect(), [(*pair, count) for pair, count in expected_counts.items()]
    )


def test_empty_input_returns_no_rows(spark, aligner):
    assert alignment.score_links(
        aligner.align(create_documents_df(spark, []), list(alignment.OUTPUT_TYPES))
    ).isEmpty()
