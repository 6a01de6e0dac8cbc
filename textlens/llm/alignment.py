"""Align the tokens of two tokenizers, A and B, by their byte spans.

Two tokens are *linked* if their byte spans overlap. Token boundaries shared by A and B split a text into *groups*,
the smallest spans made of whole tokens in both. Links are used to transfer labels or probabilities from one model's
tokens to the other's, and link counts over a corpus give the best-matching id of A for each id of B.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
    zeroifnull,
)
from tokenizers import Tokenizer

from textlens.llm.batches import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    cache_per_worker,
    sliced_udf,
)
from textlens.llm.byte_bpe import bytes_by_id
from textlens.llm.columns import unpack_row, pack_row, sanitize_text, with_struct_fields
from textlens.llm.lockstep import link_overlapping_tokens
from textlens.llm.sentence_pieces import SentencePieceEncoder
from textlens.llm.staging import materialize, workspace
from textlens.llm.tokenizing import Encoder, load_tokenizer
from textlens.operators.joins import lookup_join
from textlens.sources import filesystem

# Available output columns and their Spark SQL types. Token positions are zero-based within each text.
OUTPUT_TYPES = {
    "n_a": "bigint",
    "n_b": "bigint",
    "n_groups": "bigint",
    "n_links": "bigint",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    # The positions of the two tokens in each link.
    "links": "array<struct<a:int,b:int>>",
    # The end offset of each group, in bytes of the text including its leading space.
    "cuts": "array<int>",
    # The token ids of each group, serialized as "a1,a2|b1;a3|b2,b3".
    "groups": "string",
    # The distinct pairs of linked ids, each packed as a_id * 2**21 + b_id, and the link count of each pair.
    "pairs": "array<bigint>",
    "pair_links": "array<int>",
}

_ID_BITS = 21
_PAIR_BITS = 2 * _ID_BITS


class TokenAligner:
    """Aligns a byte-level BPE tokenizer (A) with a SentencePiece model (B)."""

    def __init__(
        self, spark: SparkSession, tokenizer: Tokenizer, sentencepiece_model: bytes
    ):
        self._encoders = cache_per_worker(
            spark, _Encoders, tokenizer.to_str(), sentencepiece_model
        )

    @classmethod
    def from_files(
        cls, spark: SparkSession, tokenizer_path: str, sentencepiece_path: str
    ) -> TokenAligner:
        """Load both tokenizers from files. They are broadcast, so executors do not need a local copy."""
        return cls(
            spark,
            load_tokenizer(spark, tokenizer_path),
            filesystem.read_bytes(spark, sentencepiece_path),
        )

    def align(
        self,
        documents: DataFrame,
        outputs: Sequence[str] = ("a_ids", "b_ids", "links", "cuts"),
    ) -> DataFrame:
        """Align each full ``text`` and add columns from :data:`OUTPUT_TYPES`. Only requested outputs are computed.

        B prepends a space to the text, so A's input gets one too. Special token strings are treated as plain text.
        A text has no tokens if it is null or empty, or if either tokenizer does not preserve its bytes. Rows are
        aligned independently with no shuffle, so duplicate rows, null ids and empty DataFrames need no special
        handling. Existing columns with the same name as an output are overwritten; all others are preserved.
        """
        get_encoders = self._encoders
        output_names = list(outputs)

        def align_batch(prefixed_texts: pa.Array) -> pa.Array:
            alignment = _Alignment(*get_encoders().encode(prefixed_texts))
            return pa.StructArray.from_arrays(
                [getattr(alignment, name)() for name in output_names], output_names
            )

        align_udf = sliced_udf(
            align_batch,
            f"struct<{','.join(f'{name}:{OUTPUT_TYPES[name]}' for name in output_names)}>",
        )
        return with_struct_fields(
            documents, align_udf(concat(lit(" "), sanitize_text()))
        )


def count_pairs(aligned_df: DataFrame) -> DataFrame:
    """Aggregate a corpus's ``pairs`` and ``pair_links`` into ``pair, a_id, b_id, count, is_best`` per linked id pair.

    ``count`` is the number of links, including those from duplicate rows. ``is_best`` marks the pairs with the
    highest count for their ``b_id``, including ties. Links are partially aggregated in each task, and the number
    of pairs per id is bounded by the vocabulary size.
    """
    counts_df = (
        aligned_df.select(_explode_pairs())
        .groupBy("pair")
        .agg(F.sum("links").alias("count"))
    )
    a_id = shiftright("pair", _ID_BITS).cast("int")
    b_id = (col("pair") % (1 << _ID_BITS)).cast("int")
    unpacked_df = counts_df.select(
        "pair", a_id.alias("a_id"), b_id.alias("b_id"), "count"
    )
    return unpacked_df.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def score_links(aligned_df: DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``pair_links`` with scores for how frequent each row's links are across the corpus.

    ``count_sum`` is the sum of the :func:`count_pairs` count over the row's links, and ``n_best`` is the number of
    links whose pair has ``is_best`` set. Both are 0 for rows with no links. Each input row produces one output row,
    even if it is a duplicate or has a null id. ``aligned_df`` is evaluated once. Existing columns with the same
    name as an output are overwritten; all others are preserved.
    """
    passthrough = pack_row().dropFields("pairs", "pair_links").alias("row")
    with workspace(aligned_df.sparkSession, "alignment") as stage:
        indexed_df = stage(
            aligned_df.select(
                monotonically_increasing_id().alias("number"),
                passthrough,
                "pairs",
                "pair_links",
            )
        )
        counts_df = stage(count_pairs(indexed_df).select("pair", "count", "is_best"))
        link_count = col("links").cast("bigint")
        scores_df = (
            lookup_join(
                indexed_df.select("number", _explode_pairs()), counts_df, "pair"
            )
            .groupBy("number")
            .agg(
                F.sum(when(col("is_best"), link_count)).alias("best"),
                F.sum(link_count * col("count")).alias("total"),
            )
        )
        joined_df = indexed_df.select("number", "row").join(scores_df, "number", "left")
        return materialize(
            unpack_row(
                joined_df, n_best=zeroifnull("best"), count_sum=zeroifnull("total")
            ),
            "link-scores",
        )


def _explode_pairs() -> Column:
    return inline(arrays_zip("pairs", "pair_links")).alias("pair", "links")


class _TokenBatch(NamedTuple):
    """The flattened tokens of a batch: token ids, per-text offsets into them, and each token's end byte offset."""

    ids: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray


class _Encoders:
    """Worker-side encoders for both tokenizers."""

    def __init__(self, tokenizer_json: str, sentencepiece_model: bytes):
        piece_encoder = SentencePieceEncoder(sentencepiece_model)
        bpe_token_bytes = bytes_by_id(
            Tokenizer.from_str(tokenizer_json).get_vocab(with_added_tokens=False)
        )
        self._sides = (Encoder(tokenizer_json), bpe_token_bytes), (
            piece_encoder,
            piece_encoder.token_bytes,
        )
        max_vocab_size = max(len(bpe_token_bytes), len(piece_encoder.token_bytes))
        if max_vocab_size > 1 << _ID_BITS:
            raise ValueError(f"a vocabulary may have {1 << _ID_BITS} ids at most")
        self._spellings = pa.array(
            (
                f"{token_id}{sep}"
                for token_id in range(max_vocab_size)
                for sep in _SEPARATORS
            ),
            pa.binary(),
        )

    def encode(
        self, prefixed_texts: pa.Array
    ) -> tuple[_TokenBatch, _TokenBatch, pa.Array]:
        """Return the tokens of A, the tokens of B, and a lookup table of every decimal id with every separator.

        Texts that either tokenizer does not encode losslessly get no tokens.
        """
        is_lossless, encoded = np.ones(len(prefixed_texts), bool), []
        for encoder, token_bytes in self._sides:
            ids, offsets = flatten_lists(encoder.encode(prefixed_texts))
            data, byte_offsets = flatten_bytes(token_bytes.take(ids))
            matches_input = pc.equal(
                to_binary_array(data, byte_offsets[offsets]),
                prefixed_texts.cast(pa.large_binary()),
            )
            is_lossless &= matches_input.to_numpy(zero_copy_only=False)
            encoded.append((ids, np.diff(offsets), np.diff(byte_offsets)))

        def filter_lossless(
            ids: np.ndarray, token_counts: np.ndarray, byte_lengths: np.ndarray
        ) -> _TokenBatch:
            mask = np.repeat(is_lossless, token_counts)
            return _TokenBatch(
                ids[mask],
                lengths_to_offsets(token_counts * is_lossless),
                np.cumsum(byte_lengths[mask]),
            )

        return *(filter_lossless(*side) for side in encoded), self._spellings


# Separators after an id in ``groups``: before another id of the same tokenizer, between A and B, between groups,
# and at the end of the text.
_SEPARATORS = (",", "|", ";", "")


class _Alignment:
    """The token alignment of a batch of texts, with one method per key of :data:`OUTPUT_TYPES`."""

    def __init__(self, a: _TokenBatch, b: _TokenBatch, id_strings: pa.Array):
        self._a = a
        self._b = b
        self._spellings = id_strings
        self._a_at, self._b_at, is_group_end = link_overlapping_tokens(
            a.ends, b.ends, a.offsets
        )
        self._last_a, self._last_b = self._a_at[is_group_end], self._b_at[is_group_end]
        self._link_offsets = np.searchsorted(self._a_at, a.offsets)
        self._group_offsets = np.searchsorted(self._last_a, a.offsets)

    def n_a(self) -> pa.Array:
        return pa.array(np.diff(self._a.offsets))

    def n_b(self) -> pa.Array:
        return pa.array(np.diff(self._b.offsets))

    def n_groups(self) -> pa.Array:
        return pa.array(np.diff(self._group_offsets))

    def n_links(self) -> pa.Array:
        return pa.array(np.diff(self._link_offsets))

    def a_ids(self) -> pa.Array:
        return to_list_array(self._a.ids, self._a.offsets)

    def b_ids(self) -> pa.Array:
        return to_list_array(self._b.ids, self._b.offsets)

    def links(self) -> pa.Array:
        link_counts = np.diff(self._link_offsets)
        sides = ((self._a_at, self._a), (self._b_at, self._b))
        positions = [
            (indices - np.repeat(batch.offsets[:-1], link_counts)).astype(np.int32)
            for indices, batch in sides
        ]
        return to_list_array(
            pa.StructArray.from_arrays(positions, ["a", "b"]), self._link_offsets
        )

    def cuts(self) -> pa.Array:
        text_starts = np.append(0, self._a.ends)[self._a.offsets[:-1]]
        ends = self._a.ends[self._last_a] - np.repeat(
            text_starts, np.diff(self._group_offsets)
        )
        return to_list_array(ends.astype(np.int32), self._group_offsets)

    def groups(self) -> pa.Array:
        a, b = self._a, self._b
        run_lengths = np.diff(
            np.column_stack([self._last_a, self._last_b]), axis=0, prepend=-1
        ).ravel()
        is_b_token = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
        ids = np.empty(len(is_b_token), np.int32)
        ids[~is_b_token], ids[is_b_token] = a.ids, b.ids

        sep_indices = np.zeros(len(ids), np.int32)
        run_ends = np.cumsum(run_lengths) - 1
        text_offsets = a.offsets + b.offsets
        sep_indices[run_ends[0::2]], sep_indices[run_ends[1::2]] = _SEPARATORS.index(
            "|"
        ), _SEPARATORS.index(";")
        sep_indices[text_offsets[text_offsets > 0] - 1] = _SEPARATORS.index("")
        data, byte_offsets = flatten_bytes(
            self._spellings.take(ids * len(_SEPARATORS) + sep_indices)
        )
        return to_binary_array(data, byte_offsets[text_offsets]).cast(pa.string())

    def pairs(self) -> pa.Array:
        keys, _, offsets = self._distinct_pairs
        return to_list_array(keys & (1 << _PAIR_BITS) - 1, offsets)

    def pair_links(self) -> pa.Array:
        _, counts, offsets = self._distinct_pairs
        return to_list_array(counts.astype(np.int32), offsets)

    @cached_property
    def _distinct_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text_keys = np.arange(len(self._link_offsets)) << _PAIR_BITS
        pairs = (
            self._a.ids[self._a_at].astype(np.int64) << _ID_BITS
            | self._b.ids[self._b_at]
        )
        keys, counts = np.unique(
            np.repeat(text_keys[:-1], np.diff(self._link_offsets)) | pairs,
            return_counts=True,
        )
        return keys, counts, np.searchsorted(keys, text_keys)
