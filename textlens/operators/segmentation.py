"""Dictionary-based word segmentation for Han text.

Spark splits each text into runs of Han characters and runs of other letters. Each word boundary in a
run depends on the previous one, which is hard to express with SQL functions, so all runs in an
Arrow batch are segmented together with NumPy. No shuffle is needed unless the dictionary is too
large to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    explode,
    lit,
    regexp_extract_all,
    startswith,
    struct,
    substring,
)

from textlens.functions.text import HAN_RUN_PATTERN, extract_script_runs
from textlens.operators.joins import salted_join
from textlens.runtime import measure_size, get_worker_broadcast_limit

_CODE_POINTS = 0x110000

# A trie stored as an index of (node, character) edges and an end-of-word flag per node, so traversal can
# be vectorised over all positions in a batch. The edge at index i leads to node i + 1.
_Trie = tuple[pd.Index, np.ndarray]


class Segmenter:
    """Segments a ``text`` column into ``words``.

    Han runs are split into dictionary entries and single characters. Any other alphanumeric run
    becomes one lowercase word, and all remaining characters are delimiters.

    :param dictionary: DataFrame with a ``word`` column. Entries with non-Han characters never match.
    :param smart: optimise over whole runs, preferring the fewest tokens, then the largest product of token
        lengths, then longer tokens first. Otherwise, use forward maximum matching.
    """

    def __init__(self, dictionary: DataFrame, *, smart: bool = False):
        self.smart = smart
        word = col("word")
        self.dictionary = dictionary.select(word).where(
            (F.length(word) > 1) & word.rlike(rf"\A{HAN_RUN_PATTERN}\z")
        )
        self._trie = None
        if measure_size(self.dictionary).bytes <= get_worker_broadcast_limit(
            dictionary.sparkSession
        ):
            entries = self.dictionary.toArrow()["word"].to_pylist()
            self._trie = dictionary.sparkSession.sparkContext.broadcast(
                _build_trie(entries)
            )

    def segment(
        self, texts: DataFrame, key_cols: Sequence[str], name: str = "words"
    ) -> DataFrame:
        """Add the words in order, keeping duplicates; null text has none. ``key_cols`` must identify a row's text."""
        runs = extract_script_runs(col("text"))
        smart = self.smart
        if (broadcast_trie := self._trie) is not None:

            @arrow_udf("array<string>")
            def segment_with_broadcast(run_lists: pa.Array) -> pa.Array:
                return _segment_runs(run_lists, broadcast_trie.value, smart)

            return texts.withColumn(name, segment_with_broadcast(runs))

        @arrow_udf("array<string>")
        def segment_with_joined_entries(
            run_lists: pa.Array, entries: pa.Array
        ) -> pa.Array:
            return _segment_runs(
                run_lists, _build_trie(entries.flatten().unique().to_pylist()), smart
            )

        keyed = texts.withColumn("_key", struct(*key_cols))
        with_entries = keyed.join(self._entries_in(keyed), "_key", "left")
        return with_entries.select(
            *texts.columns, segment_with_joined_entries(runs, "_entries").alias(name)
        )

    def _entries_in(self, texts: DataFrame) -> DataFrame:
        """Find the dictionary entries that occur in each text, using their two-character prefix as the join key."""
        max_length = self.dictionary.agg(F.max(F.length("word"))).first()[0] or 2
        lookaheads = regexp_extract_all(
            "text", lit(rf"(?=(\p{{IsHan}}{{2,{max_length}}}))"), 1
        )
        substrings = texts.select(
            "_key", explode(array_distinct(lookaheads)).alias("ahead")
        )
        entries = self.dictionary.distinct().withColumn(
            "start", substring("word", 1, 2)
        )
        candidates = salted_join(
            substrings.withColumn("start", substring("ahead", 1, 2)), entries, "start"
        )
        matches = candidates.where(startswith("ahead", "word"))
        return matches.groupBy("_key").agg(collect_set("word").alias("_entries"))


def _build_trie(words: Iterable[str]) -> _Trie:
    edges: dict[int, int] = {}
    terminal_nodes = []
    for word in words:
        node = 0
        for character in word:
            node = edges.setdefault(
                node * _CODE_POINTS + ord(character), len(edges) + 1
            )
        terminal_nodes.append(node)
    return pd.Index(list(edges), dtype=np.int64), np.isin(
        np.arange(len(edges) + 1), terminal_nodes
    )


def _find_matches(
    trie: _Trie, code_points: np.ndarray, remaining: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(length, start positions)`` for dictionary matches that fit in the ``remaining`` length of their run."""
    edges, is_terminal = trie
    starts = np.arange(len(code_points))
    nodes = np.zeros(len(code_points), dtype=np.int64)
    length = 0
    while len(starts):
        nodes = (
            edges.get_indexer(nodes * _CODE_POINTS + code_points[starts + length]) + 1
        )
        length += 1
        yield length, starts[is_terminal[nodes]]
        can_extend = (nodes > 0) & (remaining[starts] > length)
        starts = starts[can_extend]
        nodes = nodes[can_extend]


def _segment_runs(run_lists: pa.ListArray, trie: _Trie, smart: bool) -> pa.ListArray:
    """Segment a batch of runs into words by computing new offsets into the same byte buffer."""
    runs = run_lists.flatten().cast(pa.string())
    is_non_han = pc.invert(pc.match_substring_regex(runs, r"^\p{Han}"))
    lowercased = pa.array(
        [run.lower() for run in runs.filter(is_non_han).to_pylist()], pa.string()
    )
    runs = pc.replace_with_mask(runs, is_non_han, lowercased)

    text = pc.binary_join(pa.ListArray.from_arrays([0, len(runs)], runs), "")[0]
    code_points = np.frombuffer(text.as_py().encode("utf-32-le"), dtype=np.int32)
    run_lengths = pc.utf8_length(runs).to_numpy()
    run_bounds = np.concatenate([[0], np.cumsum(run_lengths)])
    remaining = np.repeat(run_bounds[1:], run_lengths) - np.arange(len(code_points))

    matches = list(_find_matches(trie, code_points, remaining))
    token_lengths = np.where(
        np.repeat(is_non_han.to_numpy(zero_copy_only=False), run_lengths), remaining, 1
    )
    for length, starts in matches:
        token_lengths[starts] = length
    if smart:
        _resolve_overlaps(token_lengths, matches)

    is_word_start = np.zeros(len(code_points) + 1, dtype=bool)
    is_word_start[-1] = True
    cursors = run_bounds[:-1]
    while len(cursors):
        is_word_start[cursors] = True
        cursors = (cursors + token_lengths[cursors])[
            token_lengths[cursors] < remaining[cursors]
        ]

    data = text.as_buffer()
    byte_offsets = np.append(
        np.flatnonzero(np.frombuffer(data, dtype=np.uint8) >> 6 != 2), len(data)
    ).astype(np.int32)
    word_offsets = byte_offsets[is_word_start]
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data
    )
    row_run_offsets = run_lists.offsets.to_numpy()
    row_word_offsets = np.searchsorted(
        np.flatnonzero(is_word_start), run_bounds[row_run_offsets - row_run_offsets[0]]
    )
    return pa.ListArray.from_arrays(row_word_offsets.astype(np.int32), words)


def _resolve_overlaps(
    token_lengths: np.ndarray, matches: list[tuple[int, np.ndarray]]
) -> None:
    """Replace longest-match token lengths in place with those of the optimal segmentation.

    Spans between boundaries that no word crosses can be segmented independently. Dynamic programming
    is only needed for spans that are not covered by a single word.
    """
    max_ends = np.maximum.accumulate(np.arange(len(token_lengths)) + token_lengths)
    span_ends = np.flatnonzero(max_ends == np.arange(1, len(token_lengths) + 1)) + 1
    span_sizes = np.diff(span_ends, prepend=0)
    is_ambiguous = token_lengths[span_ends - span_sizes] < span_sizes
    in_ambiguous_span = np.repeat(is_ambiguous, span_sizes)
    candidates: dict[int, list[int]] = {}
    for length, starts in matches:
        for start in starts[in_ambiguous_span[starts]].tolist():
            candidates.setdefault(start, [1]).append(length)

    for end, size in zip(
        span_ends[is_ambiguous].tolist(), span_sizes[is_ambiguous].tolist()
    ):
        best = {end: (0, 1, 0)}
        for i in range(end - 1, end - size - 1, -1):
            best[i] = max(
                (best[i + step][0] - 1, best[i + step][1] * step, step)
                for step in candidates.get(i, (1,))
            )
            token_lengths[i] = best[i][2]
