import zlib
from itertools import accumulate

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.samples import edge_case_rows, create_documents_df
from textlens.llm import queries
from textlens.llm.token_files import read_token_files, write_token_files


def expected_token_ids(tokenizer, text, eos_id=2):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]


def test_edge_case_rows_round_trip_in_order(
    spark, word_tokenizer, tmp_path, many_partitions
):
    rows = edge_case_rows()
    output_dir = tmp_path / "with space"
    manifest = write_token_files(
        create_documents_df(spark, rows, "ids", "start"),
        str(output_dir),
        word_tokenizer,
        2,
    )
    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )

    assert_same_rows(
        [(row.doc_id, row.ids) for row in actual],
        [(doc_id, expected_token_ids(word_tokenizer, text)) for doc_id, text in rows],
    )
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == list(
        accumulate((len(row.ids) for row in actual[:-1]), initial=0)
    )

    assert len(manifest["parts"]) > 1
    token_arrays = [
        np.memmap(output_dir / f"{part['name']}.bin", "<u2", "r")
        for part in manifest["parts"]
    ]
    start_offsets = [
        part["base"] + np.fromfile(output_dir / f"{part['name']}.idx", "<u8")[:-1]
        for part in manifest["parts"]
    ]
    assert np.concatenate(token_arrays).tolist() == [
        token_id for row in actual for token_id in row.ids
    ]
    assert np.concatenate(start_offsets).tolist() == [row.start for row in actual]


def test_uint32_ids_orphaned_files_and_corruption(spark, word_tokenizer, tmp_path):
    documents_df = create_documents_df(spark, [(1, "a text")])
    manifest = write_token_files(documents_df, str(tmp_path), word_tokenizer, 70_000)
    # Simulate an orphaned part file left by a failed task attempt.
    (tmp_path / "part-000000-failed.bin").write_bytes(b"\0" * 6)
    assert manifest["id_type"] == "<u4"
    assert read_token_files(spark, str(tmp_path)).collect() == [
        (1, 0, expected_token_ids(word_tokenizer, "a text", 70_000))
    ]

    with pytest.raises(FileExistsError):
        write_token_files(documents_df, str(tmp_path), word_tokenizer, 2)
    (tmp_path / f"{manifest['parts'][0]['name']}.bin").write_bytes(b"\0" * 4)
    with pytest.raises(Exception, match="do not fit together"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input(spark, word_tokenizer, tmp_path):
    assert (
        write_token_files(
            create_documents_df(spark, []), str(tmp_path), word_tokenizer, 2
        )["parts"]
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_tokenize_to_files_query(spark, corpus, corpus_texts, word_tokenizer):
    token_arrays = [
        np.array(expected_token_ids(word_tokenizer, text), "<u4")
        for text in corpus_texts.values()
    ]
    expected = zip(
        corpus_texts,
        accumulate(map(len, token_arrays), initial=0),
        map(len, token_arrays),
        map(zlib.crc32, token_arrays),
    )
    assert_same_rows(queries.tokenize_to_files(spark, corpus).collect(), expected)
