"""Tokenization over Arrow batches with the ``tokenizers`` library.

The library encodes about 1 MB/s and spends nearly all of that time on repeated words. When a
tokenizer never merges across words, texts are therefore split at word boundaries, each distinct
word is encoded once per worker and cached, and the token ids are reassembled with Arrow.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from enum import StrEnum
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from textlens.llm.batches import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
)
from textlens.llm.memo import BytesCache
from textlens.sources import filesystem

# Pre-tokenization patterns for byte-level BPE and for BPE with end-of-word markers.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WORD_END_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

# Tokenizer steps that split at every boundary used by _split_into_words, and steps that never act across one.
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": BYTE_LEVEL_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "Split",
        "pattern": {"Regex": WORD_END_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "ByteLevel", "add_prefix_space": False},
)
_COLLAPSE_WHITESPACE_STEP = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

_MEMO_BYTES = 64 << 20
_WORDS_PER_CALL = 128
_ID_DTYPE = np.dtype(np.int32)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the local ``TOKENIZER_DIR``."""
    return (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


def load_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a tokenizer from its JSON file. It is shipped with the job, so executors do not need the file."""
    return Tokenizer.from_str(filesystem.read_text(spark, path))


class IdFormat(StrEnum):
    """Column format for token ids: an array, or packed little-endian 32-bit integers, which Spark transfers much faster."""

    LIST = "array<int>"
    BYTES = "binary"

    def column(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        int32_ids = ids.astype("<i4")
        return (
            to_list_array(int32_ids, offsets)
            if self == self.LIST
            else to_binary_array(int32_ids, 4 * offsets).cast(pa.binary())
        )


class Encoder:
    """Executor-side text encoder. Adds no special tokens and treats any in the input as ordinary text."""

    def __init__(self, tokenizer_json: str):
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        self.works_by_word = _never_merges_across_words(json.loads(tokenizer_json))
        self._recall = BytesCache(partial(_encode_words, self._tokenizer), _MEMO_BYTES)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids per text. Texts must not be null."""
        if self.works_by_word:
            words, word_offsets = _split_into_words(texts)
            dict_encoded = words.dictionary_encode()
            packed_ids = self._recall(dict_encoded.dictionary).take(
                dict_encoded.indices
            )
        else:
            packed_ids = _encode_each(self._tokenizer, texts)
            word_offsets = np.arange(len(texts) + 1)
        data, offsets = flatten_bytes(packed_ids)
        return to_list_array(
            data.view(_ID_DTYPE), offsets[word_offsets] // _ID_DTYPE.itemsize
        )

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids with ``end_id`` appended to each text, and the per-text offsets."""
        values, offsets = flatten_lists(self.encode(texts))
        return np.insert(values, offsets[1:], end_id), offsets + np.arange(len(offsets))


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    """Return the token ids of each text, packed into bytes."""
    encoded_batches = (
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in _batch_texts(texts)
    )
    return pa.array(
        [
            np.array(encoding.ids, _ID_DTYPE).tobytes()
            for encodings in encoded_batches
            for encoding in encodings
        ],
        pa.large_binary(),
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Like :func:`_encode_each`, but concatenate space-prefixed words and split their token ids by offset.

    This amortizes the library's per-text overhead, which costs about as much as encoding a word.
    """
    data, offsets = flatten_bytes(words)
    second_byte_indices = np.minimum(offsets[:-1] + 1, offsets[1:] - 1)
    can_concat = (data[offsets[:-1]] == ord(" ")) & _starts_with_non_whitespace(
        data[second_byte_indices]
    )
    prefixed_words = words.filter(can_concat).cast(pa.large_string())

    ids, token_starts, token_counts = [], [], []
    for batch in _batch_texts(prefixed_words):
        encoding = tokenizer.encode("".join(batch), add_special_tokens=False)
        ids += encoding.ids
        token_starts += [start for start, _ in encoding.offsets]
        token_counts.append(len(encoding))
    word_boundaries = lengths_to_offsets(pc.utf8_length(prefixed_words).to_numpy())
    absolute_starts = np.repeat(
        word_boundaries[:-1:_WORDS_PER_CALL], token_counts
    ) + np.array(token_starts, np.int64)
    packed_ids = to_binary_array(
        np.array(ids, _ID_DTYPE),
        np.searchsorted(absolute_starts, word_boundaries) * _ID_DTYPE.itemsize,
    )

    combined = pa.concat_arrays(
        [_encode_each(tokenizer, words.filter(~can_concat)), packed_ids]
    )
    return combined.take(np.argsort(np.argsort(can_concat, stable=True)))


def _batch_texts(texts: pa.Array) -> Iterator[list[str]]:
    strings = texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
    return (
        strings[start : start + _WORDS_PER_CALL]
        for start in range(0, len(strings), _WORDS_PER_CALL)
    )


def _starts_with_non_whitespace(first_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes guaranteed to start a non-whitespace character.

    In UTF-8, non-ASCII whitespace starts with C2 or E1 to E3, so those lead bytes are excluded.
    """
    is_ascii = (first_bytes > 0x20) & (first_bytes < 0x7F)
    return is_ascii | (
        (first_bytes > 0xC2) & ((first_bytes < 0xE1) | (first_bytes > 0xE3))
    )


def _never_merges_across_words(config: dict) -> bool:
    def matches_any(step: dict, specs) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    steps = []
    for component, steps_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if config[component]:
            steps += config[component].get(steps_key, [config[component]])
    drops_spaces = any(
        step.get("pattern") == {"Regex": WORD_END_PATTERN} for step in steps
    )
    allowed_steps = (
        *_SPLITTING_STEPS,
        *_LOCAL_STEPS,
        *([_COLLAPSE_WHITESPACE_STEP] if drops_spaces else []),
    )
    first_split = next(
        (step for step in steps if step["type"] in ("ByteLevel", "Split")), {}
    )
    return (
        matches_any(first_split, _SPLITTING_STEPS)
        and all(matches_any(step, allowed_steps) for step in steps)
        and all(token["special"] for token in config["added_tokens"])
        and not config["model"].get("dropout")
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly at positions where both pre-tokenization patterns always end a match.

    Splits occur before a space and around a line feed when a non-whitespace character follows, and between
    a lowercase ASCII letter and a full stop or comma. Returns the words and each text's offset into them.
    """
    data, offsets = flatten_bytes(texts)
    current_byte, next_byte = data[:-1], data[1:]
    # Mask the first character of each text so that the lookahead does not cross from one text to the next.
    is_non_whitespace = np.append(_starts_with_non_whitespace(data), False)
    is_non_whitespace[offsets] = False
    next_is_non_whitespace = is_non_whitespace[1:-1]
    is_line_feed = next_is_non_whitespace & (current_byte == ord("\n"))
    is_word_end = (
        (current_byte >= ord("a"))
        & (current_byte <= ord("z"))
        & ((next_byte == ord(".")) | (next_byte == ord(",")))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(current_byte)] = is_line_feed | (
        next_is_non_whitespace & (current_byte == ord(" "))
    )
    is_boundary[1 : len(current_byte) + 1] |= is_line_feed | is_word_end
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
