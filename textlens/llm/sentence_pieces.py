"""SentencePiece tokenization over Arrow batches.

As in :mod:`textlens.llm.tokenizing`, each distinct word is encoded once per worker if no piece spans two words.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from textlens.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)
from textlens.llm.memo import BytesCache

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_MEMO_BYTES = 64 << 20
_ID_DTYPE = np.dtype(np.int32)


class SentencePieceEncoder:
    """Executor-side encoder for SentencePiece models that prepend a space to every text.

    :ivar token_bytes: the bytes of each token, indexed by token id.
    """

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        pieces = [
            processor.id_to_piece(token_id).replace(_SPACE_MARKER, " ")
            for token_id in range(len(processor))
        ]
        piece_bytes = (
            (
                bytes.fromhex(piece[3:-1])
                if processor.is_byte(token_id)
                else piece.encode()
            )
            for token_id, piece in enumerate(pieces)
        )
        self.token_bytes = pa.array(piece_bytes, pa.binary())
        self.works_by_word = not any(" " in piece.lstrip(" ") for piece in pieces)
        self._recall = BytesCache(self._encode_each, _MEMO_BYTES)

    def encode(self, prefixed_texts: pa.Array) -> pa.Array:
        """Return a list of token ids per text. Texts must already start with the space that the model adds."""
        if self.works_by_word:
            words, word_offsets = _split_before_spaces(prefixed_texts)
            dict_encoded = words.dictionary_encode()
            packed_ids = self._recall(dict_encoded.dictionary).take(
                dict_encoded.indices
            )
        else:
            packed_ids = self._encode_each(prefixed_texts)
            word_offsets = np.arange(len(prefixed_texts) + 1)
        data, offsets = flatten_bytes(packed_ids)
        return to_list_array(
            data.view(_ID_DTYPE), offsets[word_offsets] // _ID_DTYPE.itemsize
        )

    def _encode_each(self, prefixed_texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed into bytes."""
        texts = (
            pc.utf8_slice_codeunits(prefixed_texts.cast(pa.large_string()), 1)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        id_lists = self._processor.encode(texts, num_threads=1) if texts else []
        lengths = np.fromiter(map(len, id_lists), np.int64)
        return to_binary_array(
            np.fromiter(chain.from_iterable(id_lists), _ID_DTYPE),
            lengths_to_offsets(lengths) * _ID_DTYPE.itemsize,
        )


def _split_before_spaces(prefixed_texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of spaces. Return the words and each text's offset into them."""
    data, offsets = flatten_bytes(prefixed_texts)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    # Don't split off a single trailing space: it would be treated as an empty text, which has no token ids.
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
