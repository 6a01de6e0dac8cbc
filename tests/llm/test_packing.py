import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.frames import create_df
from tests.llm.samples import edge_case_rows, create_documents_df
from textlens.llm import queries
from textlens.llm.packing import (
    assemble_sequences,
    best_fit,
    chunk_documents,
    bin_count_lower_bound,
    pack_chunks,
)

LENGTHS = st.lists(st.integers(0, 20), min_size=1, max_size=8)


def optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = [
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        optimal_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def count_valid_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def expected_chunks(tokenizer, doc_id, text, capacity):
    token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for chunk_index, end in enumerate(sorted(range(len(token_ids), 0, -capacity))):
        start = max(end - capacity, 0)
        yield doc_id, chunk_index, start, end - start, token_ids[start:end]


@given(LENGTHS)
@settings(max_examples=200, deadline=None, database=None)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths):
    lengths = sorted(lengths, reverse=True)
    bins, _ = best_fit(lengths, 20)
    assert (
        -(-sum(lengths) // 20)
        <= bin_count_lower_bound(np.array(lengths), 20)
        <= optimal_bin_count(lengths, 20)
        <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.array([34] * 30), 100) == 15
    assert bin_count_lower_bound(np.array([80] * 10 + [25] * 8), 100) == 12
    assert best_fit([6, 5, 4, 3], 9)[0].tolist() == [0, 1, 1, 0]


def test_edge_case_rows_are_chunked_packed_and_assembled(spark, byte_tokenizer):
    rows = edge_case_rows()
    chunks_df = chunk_documents(
        create_documents_df(spark, rows, "length", "ids"),
        byte_tokenizer,
        0,
        capacity=100,
    )
    packed_df = pack_chunks(
        chunks_df.withColumns(
            {name: lit("mine") for name in ("piece_id", "offset", "row")}
        ),
        100,
    )
    actual = packed_df.collect()
    assert_same_rows(
        [row[:5] for row in actual],
        [chunk for row in rows for chunk in expected_chunks(byte_tokenizer, *row, 100)],
    )
    assert {(row.piece_id, row.row) for row in actual} == {("mine", "mine")}

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_valid_sequences(actual, 100)
    assert all(
        sequences[row.sequence_id][row.offset : row.offset + row.length] == row.ids
        for row in actual
    )


def test_exchanges_between_pools_reduce_sequence_count(spark):
    rng = random.Random(0)
    chunks_df = create_df(
        spark,
        [(rng.randint(10, 70),) for _ in range(3000)] + [(None,), (0,), (100,)],
        "length int",
    )
    without_exchanges, with_exchanges = (
        pack_chunks(chunks_df, 100, pool_size=300, exchanges=n).collect()
        for n in (0, 2)
    )
    assert len(with_exchanges) == 3003 and any(row.gap for row in without_exchanges)
    assert count_valid_sequences(with_exchanges, 100) < count_valid_sequences(
        without_exchanges, 100
    )


def test_empty_input_and_oversized_chunk(spark, byte_tokenizer):
    assert (
        pack_chunks(
            chunk_documents(create_documents_df(spark, []), byte_tokenizer, 0)
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        pack_chunks(create_df(spark, [(101,)], "length int"), 100)


def test_pack_sequences_query(spark, corpus, corpus_texts, byte_tokenizer):
    actual = queries.pack_sequences(spark, corpus).collect()
    chunks = [
        chunk
        for item in corpus_texts.items()
        for chunk in expected_chunks(byte_tokenizer, *item, 2048)
    ]
    assert_same_rows(
        [row[:5] for row in actual],
        [(*chunk[:4], zlib.crc32(np.array(chunk[4], "<u4"))) for chunk in chunks],
    )
    assert (
        count_valid_sequences(actual, 2048)
        <= 1.01 * sum(row.length for row in actual) / 2048 + 1
    )
