"""Byte-level BPE built from a rank table: encoding with character offsets, and decoding."""

from __future__ import annotations

import base64
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from textlens.llm.batches import (
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    cache_per_worker,
    sliced_udf,
)
from textlens.llm.columns import sanitize_text
from textlens.llm.tokenizing import BYTE_LEVEL_PATTERN, Encoder
from textlens.sources import filesystem

_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def bytes_to_unicode() -> dict[int, str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    invisible_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {byte: chr(byte) for byte in range(256)} | {
        byte: chr(256 + n) for n, byte in enumerate(invisible_bytes)
    }


def tokenizer_from_ranks(
    ranks: Mapping[bytes, int], pattern: str = BYTE_LEVEL_PATTERN
) -> Tokenizer:
    """Build a tokenizer that, within each match of ``pattern``, always merges the pair with the lowest merged rank."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
    byte_to_char = bytes_to_unicode()
    vocabulary = {
        token.decode("latin-1").translate(byte_to_char): ranks[token]
        for token in sorted(ranks, key=ranks.get)
    }
    merges = [
        (token[:i], token[i:])
        for token in vocabulary
        for i in range(1, len(token))
        if token[:i] in vocabulary and token[i:] in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(pattern), "removed", invert=True),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


class ByteLevelCodec:
    """Column functions that encode and decode with one byte-level vocabulary.

    Rows are processed independently with no shuffle, so duplicate rows, empty DataFrames and extra columns
    need no special handling. A null text encodes to an empty list, like an empty text, and a null list decodes
    like an empty list. Texts are never truncated, and special token strings are treated as plain text.
    """

    def __init__(self, spark: SparkSession, tokenizer: Tokenizer):
        self._encoder = cache_per_worker(spark, Encoder, tokenizer.to_str())
        self._token_bytes = cache_per_worker(
            spark, bytes_by_id, tokenizer.get_vocab(with_added_tokens=False)
        )

    @classmethod
    def from_rank_file(
        cls, spark: SparkSession, path: str, pattern: str = BYTE_LEVEL_PATTERN
    ) -> ByteLevelCodec:
        """Load a codec from a file with one Base64-encoded token and its rank per line."""
        lines = (
            line.rpartition(" ")
            for line in filesystem.read_text(spark, path).splitlines()
            if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
        return cls(spark, tokenizer_from_ranks(ranks, pattern))

    def encode(self, text: Column | str) -> Column:
        """Encode a text as token ids."""
        get_encoder = self._encoder
        return sliced_udf(lambda texts: get_encoder().encode(texts), "array<int>")(
            sanitize_text(text)
        )

    def encode_with_offsets(self, text: Column | str) -> Column:
        """Encode a text as a struct of token ``ids`` and the ``starts`` and ``ends`` of their spans in code points.

        When a character's bytes are split across tokens, each of those tokens includes the character in its span.
        """
        get_encoder = self._encoder
        get_token_bytes = self._token_bytes

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = get_encoder().encode(texts)
            *bounds, offsets = _token_spans(texts, ids, get_token_bytes())
            fields = [
                ids,
                *(to_list_array(values.astype(np.int32), offsets) for values in bounds),
            ]
            return pa.StructArray.from_arrays(fields, ["ids", "starts", "ends"])

        return sliced_udf(
            encode_batch, "struct<ids:array<int>,starts:array<int>,ends:array<int>>"
        )(sanitize_text(text))

    def decode_bytes(self, ids: Column | str) -> Column:
        """Decode a list of token ids to bytes. A null or unknown id decodes to the UTF-8 bytes of U+FFFD."""
        get_token_bytes = self._token_bytes
        return sliced_udf(
            lambda id_lists: _join_bytes(id_lists, get_token_bytes()), "binary"
        )(ids)

    def decode(self, ids: Column | str) -> Column:
        """Decode a list of token ids to text.

        Bytes are concatenated before UTF-8 decoding, so a character split across several tokens is
        restored. A character truncated at either end of the list becomes U+FFFD.
        """
        return make_valid_utf8(self.decode_bytes(ids).cast("string"))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode a text in the same worker, returning a struct of its ``ids`` and the ``decoded`` bytes.

        The struct also summarizes the spans from :meth:`encode_with_offsets`. ``n_chars`` is the number of code
        points they cover. ``n_split_tokens`` is the number of tokens that start mid-character; splitting a
        sequence before one of these corrupts the character.
        """
        get_encoder = self._encoder
        get_token_bytes = self._token_bytes

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = get_encoder().encode(texts)
            fields = [
                ids,
                _join_bytes(ids, get_token_bytes()),
                *_span_stats(*_token_spans(texts, ids, get_token_bytes())),
            ]
            return pa.StructArray.from_arrays(
                fields, ["ids", "decoded", "n_chars", "n_split_tokens"]
            )

        return_type = (
            "struct<ids:array<int>,decoded:binary,n_chars:bigint,n_split_tokens:bigint>"
        )
        return sliced_udf(encode_and_decode, return_type)(sanitize_text(text))


def bytes_by_id(vocabulary: Mapping[str, int]) -> pa.Array:
    """Build an id-to-bytes lookup table by inverting :func:`bytes_to_unicode`. An extra last entry covers unknown ids."""
    char_to_byte = {
        ord(character): byte for byte, character in bytes_to_unicode().items()
    }
    tokens = [_REPLACEMENT_BYTES] * (max(vocabulary.values()) + 2)
    for token, token_id in vocabulary.items():
        tokens[token_id] = token.translate(char_to_byte).encode("latin-1")
    return pa.array(tokens, pa.binary())


def _join_bytes(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(token_bytes) - 1
    tokens = token_bytes.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    return pc.binary_join(to_list_array(tokens, offsets), b"")


def _token_spans(
    texts: pa.Array, id_lists: pa.Array, token_bytes: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's start and end within its text, in code points, and the per-text offsets into the tokens."""
    (data, text_offsets), (ids, id_offsets) = flatten_bytes(texts), flatten_lists(
        id_lists
    )
    cumulative_chars = lengths_to_offsets((data & 0xC0) != 0x80)
    byte_offsets = lengths_to_offsets(pc.binary_length(token_bytes).to_numpy()[ids])
    if not np.array_equal(byte_offsets[id_offsets], text_offsets):
        raise ValueError("offsets need a tokenizer that keeps every byte of a text")
    text_char_starts = np.repeat(
        cumulative_chars[text_offsets[:-1]], np.diff(id_offsets)
    )
    starts = cumulative_chars[byte_offsets[:-1] + 1] - 1 - text_char_starts
    ends = cumulative_chars[byte_offsets[1:]] - text_char_starts
    return starts, ends, id_offsets


def _span_stats(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> list[pa.Array]:
    """For each text, count the code points covered by its spans and the spans that overlap the previous span."""
    prev_ends = np.roll(ends, 1)
    prev_ends[offsets[offsets < len(ends)]] = 0
    return [
        pa.array(np.diff(lengths_to_offsets(counts)[offsets]))
        for counts in (ends - prev_ends, starts < prev_ends)
    ]
