"""Noisy channel decoding of obfuscated words, such as ``1d10t``, ``i d i o t`` and ``iiidiot``.

The channel model maps each run of a repeated glyph to candidate replacements and their costs, which form a
lattice for each suspicious span of text. A character language model trained on the whole corpus also scores
each candidate, and the Viterbi algorithm finds the lowest-cost path. Costs are negative log probabilities (base e).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm.batches import map_batches, cache_per_worker, sliced_udf, iter_slices
from textlens.llm.columns import sanitize_text

# Candidate letters for each leetspeak glyph. An asterisk can mask any vowel.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
SEPARATORS = " ._-"

_LEET_COST = 2.0
_LITERAL_GLYPH_COST = 4.0
_SEPARATOR_COST = 1.0
_DOUBLING_COST = 6.0
_ELONGATION_COST = 3.0

# The vocabulary has 48 symbols: the word boundary (0), a to z, and hash buckets shared by all other letters.
# The model predicts each symbol from the previous three in the same word, so its size is fixed.
_NUM_SYMBOLS = 48
_NGRAM_ORDER = 4
_NUM_CONTEXTS = _NUM_SYMBOLS ** (_NGRAM_ORDER - 1)
_BACKOFF_WEIGHT = 4.0
_MAX_CACHE_ENTRIES = 1 << 17
_MAX_CACHED_LENGTH = 64

# Only decode spans that have more than one plausible lattice path: three or more single glyphs with
# separators between them, and words with a repeated letter or with leetspeak next to a letter.
_GLYPH, _LETTER = r"[\w@$€!|+*]", r"[^\W\d_]"
_OBFUSCATION_PATTERN = re.compile(
    rf"(?<!{_GLYPH})(?:{_GLYPH}(?:[{SEPARATORS}]{_GLYPH}){{2,}}(?![\w@$€])"
    rf"|(?={_GLYPH}*?(?:({_LETTER})(?:\1|[0-9_@$€])|[0-9@$€!|+*]{_LETTER})){_GLYPH}*[\w@$€])"
)


def fit_character_model(documents: DataFrame) -> np.ndarray:
    """Fit a character n-gram model on the full ``text`` of all documents and return each (context, symbol) cost.

    Each context is smoothed by interpolating with the next lower order. An empty corpus gives uniform costs.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol_table = _build_symbol_table()
        counts = np.zeros(_NUM_CONTEXTS * _NUM_SYMBOLS, np.int64)
        for batch in batches:
            for texts in iter_slices(batch["text"]):
                np.add.at(
                    counts, _encode_ngrams(" ".join(texts.to_pylist()), symbol_table), 1
                )
        ngram_ids = np.flatnonzero(counts)
        yield pa.record_batch([ngram_ids, counts[ngram_ids]], ["gram", "count"])

    partial_counts = map_batches(
        documents.select(sanitize_text().alias("text")),
        count_ngrams,
        "gram bigint, count bigint",
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_NUM_CONTEXTS * _NUM_SYMBOLS, np.float32)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()

    probs = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS, np.float32)
    for order in range(1, _NGRAM_ORDER + 1):
        ngram_counts = counts.reshape(-1, *[_NUM_SYMBOLS] * order).sum(axis=0)
        context_totals = ngram_counts.sum(axis=-1, keepdims=True)
        probs = (ngram_counts + _BACKOFF_WEIGHT * probs) / (
            context_totals + _BACKOFF_WEIGHT
        )
    costs = -np.log(np.maximum(probs.ravel(), np.finfo(np.float32).tiny))
    # Consecutive word boundaries count as one, so repeats have zero cost.
    costs[0] = 0
    return costs


def deobfuscate_text(
    spark: SparkSession, costs: np.ndarray, text: Column | str = "text"
) -> Column:
    """Return the full text in lowercase with obfuscated words decoded. Null text becomes an empty string."""
    get_decoder = cache_per_worker(spark, Deobfuscator, costs)

    def deobfuscate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(get_decoder().restore, texts.to_pylist()), pa.string())

    return sliced_udf(deobfuscate_batch, "string")(sanitize_text(text))


class Deobfuscator:
    """Executor-side decoder for obfuscated text."""

    def __init__(self, costs: np.ndarray):
        self._costs = memoryview(costs)
        self._symbols = _build_symbol_table().tobytes()
        self._remembered = lru_cache(_MAX_CACHE_ENTRIES)(self.decode)
        self._arcs = lru_cache(4096)(readings)

    def restore(self, text: str) -> str:
        def decode_match(match: re.Match) -> str:
            return (
                self._remembered if len(match[0]) <= _MAX_CACHED_LENGTH else self.decode
            )(match[0])

        return _OBFUSCATION_PATTERN.sub(decode_match, text.lower())

    def decode(self, span: str) -> str:
        """Return the lowest-cost decoding of a span. Keeping only the best path per context makes this linear time."""
        costs, symbol_table = self._costs, self._symbols
        paths: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
        for glyph, run in groupby(span):
            next_paths = {}
            for candidate, channel_cost in self._arcs(glyph, len(list(run))):
                for context, (cost, backpointer) in paths.items():
                    cost += channel_cost
                    for character in candidate:
                        symbol = symbol_table[min(ord(character), 0xFFFF)]
                        cost += costs[context * _NUM_SYMBOLS + symbol]
                        context = (
                            (context * _NUM_SYMBOLS + symbol) % _NUM_CONTEXTS
                            if symbol
                            else 0
                        )
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = cost, (backpointer, candidate)
            paths = next_paths

        _, backpointer = paths[
            min(
                paths,
                key=lambda context: paths[context][0] + costs[context * _NUM_SYMBOLS],
            )
        ]
        segments = []
        while backpointer:
            backpointer, candidate = backpointer
            segments.append(candidate)
        return "".join(reversed(segments))


def readings(glyph: str, times: int) -> list[tuple[str, float]]:
    """Return the channel model's ``(replacement, cost)`` candidates for a glyph repeated ``times`` times."""
    if glyph in SEPARATORS:
        return [(glyph * times, 0.0), ("", _SEPARATOR_COST)]
    if glyph.isalpha():
        candidates, letters, cost = [(glyph * times, 0.0)], glyph, 0.0
    else:
        letters, cost = LEET_SUBSTITUTIONS.get(glyph, ""), _LEET_COST
        candidates = [(glyph * times, _LITERAL_GLYPH_COST)]
        if times == 1:
            candidates += [(letter, cost) for letter in letters]
        elif times == 2:
            candidates += [
                (first + second, 2 * cost) for first in letters for second in letters
            ]
    repeat_cost = _DOUBLING_COST if times == 2 else _ELONGATION_COST
    return candidates + [
        (letter * length, cost + repeat_cost)
        for letter in letters
        for length in (1, 2)
        if length < times
    ]


def _build_symbol_table() -> np.ndarray:
    """Map each code point up to U+FFFF to a symbol ID. Higher code points are clipped to U+FFFF, a non-letter."""
    code_points = np.arange(1 << 16, dtype=np.uint32)
    table = np.where(
        np.strings.isalpha(code_points.view("U1")),
        27 + code_points % (_NUM_SYMBOLS - 27),
        0,
    ).astype(np.uint8)
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table


def _encode_ngrams(text: str, symbol_table: np.ndarray) -> np.ndarray:
    """Encode each letter and word ending, together with its context, as an integer n-gram ID."""
    code_points = np.frombuffer(
        f"{' ' * _NGRAM_ORDER}{text.lower()} ".encode("utf-32-le"), np.uint32
    )
    symbols = symbol_table.take(code_points, mode="clip")
    ngram_ids = symbols.astype(np.int32)
    for _ in range(_NGRAM_ORDER - 1):
        ngram_ids = ngram_ids[:-1] * (symbols[:-1] != 0) * _NUM_SYMBOLS + symbols[1:]
        symbols = symbols[1:]
    return ngram_ids[ngram_ids != 0]
