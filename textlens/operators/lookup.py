"""Map-side lookups of array elements in a small table, without a shuffle.

A join would require exploding every document into rows and then shuffling the corpus to regroup them. These
functions process chunks of Arrow batches instead, looking up each distinct word once per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from textlens.pieces import in_pieces, map_batches

# Maps a token to its normalized word, or to None to drop the token.
TokenConverter = Callable[[str], "str | None"]


def convert_tokens(
    documents: DataFrame, column: str, convert: TokenConverter, name: str
) -> DataFrame:
    """Replace a token array column with a column ``name`` of converted words, preserving order."""

    def convert_batch(token_lists: pa.Array) -> list[pa.Array]:
        row_ids, word_ids, words = _convert_token_lists(token_lists, convert)
        return [_lists(words.take(word_ids), row_ids, len(token_lists))]

    return _replace_column(documents, column, convert_batch, f"{name} array<string>")


def count_tokens(
    documents: DataFrame, column: str, convert: TokenConverter
) -> DataFrame:
    """Replace a token array column with a ``bag`` of per-word counts and the total word count, ``length``."""

    def count_batch(lists: pa.Array) -> list[pa.Array]:
        row_ids, word_ids, words = _convert_token_lists(lists, convert)
        packed_keys, counts = np.unique(row_ids << 32 | word_ids, return_counts=True)
        entries = pa.StructArray.from_arrays(
            [words.take(packed_keys & 0xFFFFFFFF), counts], ["term", "tf"]
        )
        return [
            _lists(entries, packed_keys >> 32, len(lists)),
            pa.array(np.bincount(row_ids, minlength=len(lists))),
        ]

    return _replace_column(
        documents,
        column,
        count_batch,
        "bag array<struct<term: string, tf: bigint>>, length bigint",
    )


def vectorize_bags(bags: DataFrame, vocabulary: pa.Table) -> DataFrame:
    """Replace ``bag`` with ascending ``term_ids``, ``counts`` and ``weights``, using a ``term, term_id, idf`` table."""
    broadcast_vocab = bags.sparkSession.sparkContext.broadcast(
        vocabulary.sort_by("term_id")
    )

    def vectorize(lists: pa.Array) -> list[pa.Array]:
        entries = lists.flatten()
        vocab = broadcast_vocab.value
        indices = pc.index_in(
            entries.field("term"), value_set=vocab["term"].combine_chunks()
        )
        hits = pa.table(
            {
                "row": pc.list_parent_indices(lists),
                "place": indices,
                "tf": entries.field("tf"),
            }
        ).drop_null()
        row_ids, indices, counts = (column.to_numpy() for column in hits.columns)
        order = np.argsort(row_ids << 32 | indices)
        indices = indices[order]
        counts = counts[order].astype(np.int64)
        columns = (
            vocab["term_id"].to_numpy()[indices],
            counts,
            counts * vocab["idf"].to_numpy()[indices],
        )
        return [_lists(pa.array(values), row_ids, len(lists)) for values in columns]

    return _replace_column(
        bags,
        "bag",
        vectorize,
        "term_ids array<int>, counts array<bigint>, weights array<double>",
    )


def _replace_column(
    df: DataFrame, column: str, func: Callable[[pa.Array], list[pa.Array]], ddl: str
) -> DataFrame:
    schema = StructType([*df.drop(column).schema, *StructType.fromDDL(ddl)])
    column_names = schema.names

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            yield pa.record_batch(
                [*batch.drop_columns(column).columns, *func(batch[column])],
                column_names,
            )

    return map_batches(df, transform_batches, schema)


def _convert_token_lists(
    token_lists: pa.Array, convert: TokenConverter
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index and dictionary index of each retained token, plus the dictionary of distinct words."""
    tokens = token_lists.flatten().dictionary_encode()
    words = pa.array(
        map(convert, tokens.dictionary.to_numpy(zero_copy_only=False)), pa.string()
    ).dictionary_encode()
    word_ids = words.indices.take(tokens.indices)
    row_ids = pc.list_parent_indices(token_lists).filter(word_ids.is_valid())
    return row_ids.to_numpy(), word_ids.drop_null().to_numpy(), words.dictionary


def _lists(values: pa.Array, row_ids: np.ndarray, count: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(count + 1)).astype(np.int32), values
    )
