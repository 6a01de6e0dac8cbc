"""Corpus-wide deduplication of exact and near-duplicate lines.

Exact duplicates are found by digest. Near duplicates are found by a segment-partition join (Li et al.,
"Pass-Join", 2011). If a line is split into ``max_edits + 1`` segments, any line within ``max_edits`` edits
contains one of them unchanged at a nearby offset. Each line is therefore indexed by its segments and its
length, and probes the index with the few substrings that could be such a segment. This join shuffles only
hashes. The text of the candidates is then fetched, once per distinct line, and verified.

Templated lines share a segment without being similar, which creates hot keys. Instead of verifying every
pair under a hot key, the text common to its lines is stripped and the same join runs on the remainder (the
"core"). A core too short to segment, such as a number, is indexed by its deletion variants instead.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    encode,
    explode_outer,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    overlay,
    posexplode,
    posexplode_outer,
    replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from textlens.functions.binding import let
from textlens.llm.batches import flatten_bytes
from textlens.llm.columns import (
    WORD_PATTERN,
    digest,
    doc_id,
    indices,
    unpack_row,
    pack_row,
    sanitize_text,
)
from textlens.llm.edit_distance import LineBatch
from textlens.llm.staging import Stage, materialize, workspace
from textlens.llm.tiles import deal_into_tiles, map_tiles, iter_tile_pairs
from textlens.runtime import broadcast_if_small, enable_skew_join

# Sort key for lines in the corpus. The text hash breaks ties between documents that share an id.
_LOCATION_COLUMNS = ("doc_id", "text_hash", "line_no")
_LOCATION_TYPE = "struct<doc_id:bigint,text_hash:bigint,line_no:int>"
_NUM_CHARACTER_CLASSES = 64
_BIGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_REFINEMENTS = 8
# A core counts as short if it has at most this many deletion variants (11 code points at two edits).
_MAX_VARIANTS = 70


@dataclass(frozen=True)
class LineMatchConfig:
    """Thresholds and block sizes for line matching.

    Two lines match if they are equal, or both have at least ``min_length`` code points and are within
    ``max_edits`` edits. An edit inserts, deletes or replaces one code point.

    The lines under an index key are split into blocks of ``block_lines`` lines or ``block_chars`` code points,
    and a key with more than ``crowded_blocks`` blocks is a hot key. These three settings bound the work per
    task and do not affect results.
    """

    max_edits: int = 2
    min_length: int = 20
    block_lines: int = 2048
    block_chars: int = 2_000_000
    crowded_blocks: int = 8

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < self.min_length:
            raise ValueError("max_edits must be at least 0 and less than min_length")


def find_repeated_lines(
    documents: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return ``place``, ``original`` and edit ``distance`` for each line that :func:`dedup_lines` removes.

    ``place`` locates the duplicate as a struct of ``doc_id``, ``text_hash`` and zero-based ``line_no``.
    ``original`` locates the first identical line or, failing that, the first near match.
    """
    with workspace(documents.sparkSession, "lines") as stage:
        lines = _lines(documents)
        near_duplicates = _find_near_duplicate_lines(lines, match, stage)
        digests = stage(lines.select("place", digest(col("line")).alias("digest")))
        first_occurrences = digests.groupBy("digest").agg(
            F.min("place").alias("original"), F.count("*").alias("copies")
        )
        exact_duplicates = digests.join(
            enable_skew_join(first_occurrences.filter("copies > 1")), "digest"
        ).filter("place != original")
        return materialize(
            exact_duplicates.select(
                "place", "original", lit(0).alias("distance")
            ).union(near_duplicates),
            "repeated-lines",
        )


def dedup_lines(
    documents: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove from ``text`` every line that matches an earlier line, within or across documents.

    Lines are split on line feeds and ordered by ``doc_id``, then by position. Blank lines are always kept.
    Adds ``n_lines``, the line count before deduplication, and the removed line counts ``n_exact_repeats``
    and ``n_near_repeats``. A text whose lines are all removed becomes an empty string.

    Null and empty texts are unchanged and have zero lines. Long lines and texts are not truncated.
    Null ids sort first, and rows that share an id are ordered by text hash. Rows with the same id and text
    are treated as one document, but each produces an output row. Empty input returns no rows. Existing
    columns with an output column's name are overwritten; all others are preserved.
    """
    document_key = struct("place.doc_id", "place.text_hash").alias("document")
    removals = (
        find_repeated_lines(documents, match)
        .groupBy(document_key)
        .agg(
            collect_set("place.line_no").alias("removed"),
            count_if(col("distance") > 0).alias("near"),
        )
    )
    rows = documents.select(
        pack_row(),
        struct(doc_id(), xxhash64("text").alias("text_hash")).alias("document"),
    ).join(removals, "document", "left")

    def concat_remaining_lines(lines: Column) -> Column:
        return concat_ws(
            "\n",
            transform(
                array_except(indices(size(lines)), "removed"), lambda i: lines[i]
            ),
        )

    text = col("row.text")
    near_count = coalesce("near", lit(0))
    newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
    return unpack_row(
        rows,
        text=when(col("removed").isNull(), text).otherwise(
            let(split(text, "\n"), concat_remaining_lines)
        ),
        n_lines=when(text != "", newline_count + 1).otherwise(0).cast("bigint"),
        n_exact_repeats=coalesce(array_size("removed"), lit(0)) - near_count,
        n_near_repeats=near_count,
    )


def _lines(documents: DataFrame) -> DataFrame:
    texts = documents.select(
        doc_id(), xxhash64("text").alias("text_hash"), sanitize_text().alias("text")
    )
    lines = texts.select(
        "doc_id", "text_hash", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(col("line").rlike(WORD_PATTERN)).select(
        struct(*_LOCATION_COLUMNS).alias("place"), "line"
    )


class _Probe(NamedTuple):
    """A substring to look up: ``segment`` of a line ``shorter_by`` code points shorter, offset by ``shift``."""

    segment: int
    shorter_by: int
    shift: int

    def stretch(self, edits: int) -> tuple[Column, Column]:
        """Return the one-based start position and the length of the substring."""
        length = (col("length") - self.shorter_by).cast("bigint")
        start, end = (
            floor(length * boundary / (edits + 1)).cast("int")
            for boundary in (self.segment, self.segment + 1)
        )
        return start + (self.shift + 1), end - start

    def key(self, edits: int) -> Column:
        """Return the join key. Slices the fixed-width ``utf32`` column to avoid scanning for the position."""
        position, length = self.stretch(edits)
        substring = col("utf32").substr(4 * position - 3, 4 * length)
        return xxhash64(
            "scope", col("length") - self.shorter_by, lit(self.segment), substring
        )


def _build_probes(edits: int) -> list[_Probe]:
    """Return the probes that find every match of equal or shorter length, with the line's own segments first.

    At least one unchanged segment has no more edits than segments on each side of it, which bounds its shift.
    """
    probes = (
        _Probe(segment, shorter_by, shift)
        for shorter_by in range(edits + 1)
        for segment in range(edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(shorter_by - shift) <= edits - segment
    )
    return sorted(probes, key=lambda probe: (probe.shorter_by, abs(probe.shift)))


def _find_near_duplicate_lines(
    lines: DataFrame, match: LineMatchConfig, stage: Stage
) -> DataFrame:
    """Return the first occurrence of each distinct line that matches an earlier, non-identical line."""
    eligible_lines = lines.withColumns(
        {
            "member": xxhash64("line"),
            "length": F.length("line"),
            "scope": lit(0),
            "active": lit(True),
        }
    ).filter(col("length") >= match.min_length)
    postings = stage(_build_segment_postings(eligible_lines, match.max_edits))
    block_fraction = greatest(
        lit(1 / match.block_lines), least(col("length") / match.block_chars, lit(1))
    )
    candidates = stage(
        eligible_lines.join(
            broadcast_if_small(postings.select("member")), "member", "left_semi"
        )
        .groupBy("member", "length", "line")
        .agg(F.min("place").alias("place"))
        .withColumns({"line_id": col("member"), "load": block_fraction})
    )
    tile_assignments = deal_into_tiles(
        _split_hot_keys(postings, candidates, match, stage), "line_id"
    )
    verified = map_tiles(
        tile_assignments.join(candidates, "line_id").select(
            "tile", "side", "line", "place"
        ),
        lambda tiles: _verify_candidates(tiles, match.max_edits),
        f"place {_LOCATION_TYPE}, original {_LOCATION_TYPE}, distance int",
    )
    earliest_matches = verified.groupBy("place").agg(
        F.min(struct("original", "distance")).alias("earliest")
    )
    return earliest_matches.select("place", "earliest.*")


def _build_segment_postings(members: DataFrame, edits: int) -> DataFrame:
    """Return ``key, member, probe, active`` for index keys shared by two or more members of a ``scope``.

    All members probe the index, but only ``active`` ones are indexed. In the output, ``active`` marks the
    keys under which a member is indexed.
    """
    probes = _build_probes(edits)

    def explode_probe_keys(
        lines: DataFrame, selected_probes: list[_Probe]
    ) -> DataFrame:
        keys = array(*(probe.key(edits) for probe in selected_probes)).alias("keys")
        keyed = lines.withColumn("utf32", encode("line", "UTF-32")).select(
            "member", keys
        )
        # With a non-outer generator, Spark adds a non-empty filter that computes the keys a second time.
        return keyed.select("member", posexplode_outer("keys").alias("probe", "key"))

    # Every member also probes for its own segments, so the index needs only one representative per key.
    index = (
        explode_probe_keys(members.filter("active"), probes[: edits + 1])
        .groupBy("key")
        .agg(F.min("member").alias("first"))
    )
    hits = (
        explode_probe_keys(members, probes)
        .join(enable_skew_join(index), "key")
        .filter(col("member") != col("first"))
    )

    representative_probe = lit([probe.segment for probe in probes])[col("probe")].alias(
        "probe"
    )
    posting_pair = array(
        struct("member", "probe"),
        struct(col("first").alias("member"), representative_probe),
    )
    postings = (
        hits.select("key", inline(posting_pair))
        .groupBy("key", "member")
        .agg(F.min("probe").alias("probe"))
    )
    return postings.withColumn("active", col("probe") <= edits)


def _split_hot_keys(
    postings: DataFrame, members: DataFrame, match: LineMatchConfig, stage: Stage
) -> DataFrame:
    """Iteratively split large posting lists by re-indexing their members' cores. Matching pairs still share a key.

    A key with more than one block is re-indexed by deletion variants if its cores are short. Otherwise, if it
    is a hot key, the segment join is rerun on its cores. All other keys are left unchanged and verified in tiles.
    """
    final_postings, edits, columns = (
        [],
        match.max_edits,
        ("key", "line_id", "active", "load"),
    )
    for level in range(_MAX_REFINEMENTS + 1):
        postings = stage(
            postings.join(
                members.select("member", "line_id", "length", "load"), "member"
            )
        )
        active_by_key = postings.filter("active").groupBy("key")
        key_sizes = active_by_key.agg(
            F.sum("load").alias("load"), F.min("length").alias("length")
        )
        is_hot_key = (col("load") > match.crowded_blocks) & (
            col("length") >= (edits + 1) ** 2
        )
        large_keys = enable_skew_join(
            key_sizes.filter(is_hot_key | (col("load") > 1)).select(
                "key", is_hot_key.alias("is_crowded")
            )
        )
        if level == _MAX_REFINEMENTS or not large_keys.count():
            final_postings.append(postings)
            break
        large_key_postings = postings.join(large_keys, "key", "left_semi").join(
            members.select("member", "line"), "member"
        )
        cores = stage(_extract_cores(stage(large_key_postings), edits))
        is_short = (F.max("length") <= _max_short_core_length(edits)).alias("is_short")
        keys_to_split = stage(
            cores.groupBy(col("scope").alias("key"))
            .agg(is_short)
            .join(large_keys, "key")
        )
        keys_to_split = keys_to_split.filter("is_short OR is_crowded")
        cores = cores.join(
            keys_to_split.select(col("key").alias("scope"), "is_short"), "scope"
        )
        final_postings += [
            postings.join(keys_to_split, "key", "left_anti"),
            _index_by_deletion_variants(cores.filter("is_short"), edits),
        ]
        if keys_to_split.filter("NOT is_short").isEmpty():
            break
        members = stage(cores.filter("NOT is_short"))
        postings = _build_segment_postings(members, edits)
    return reduce(DataFrame.union, (df.select(*columns) for df in final_postings))


def _max_short_core_length(edits: int) -> int:
    variant_counts = (
        sum(math.comb(length, deletions) for deletions in range(edits + 1))
        for length in range(_MAX_VARIANTS)
    )
    return sum(count <= _MAX_VARIANTS for count in variant_counts) - 1


def _index_by_deletion_variants(cores: DataFrame, edits: int) -> DataFrame:
    """Index each core by all its variants with up to ``edits`` deletions. Matching cores share at least one."""

    def generate_single_deletions(text: Column) -> Column:
        return transform(
            sequence(lit(1), F.length(text) + 1),
            lambda pos: overlay(text, lit(""), pos, 1),
        )

    variants = array("line")
    for _ in range(edits):
        variants = array_distinct(
            flatten(transform(variants, generate_single_deletions))
        )
    postings = cores.repartition("member").withColumn(
        "variant", explode_outer(variants)
    )
    return postings.withColumn("key", xxhash64("scope", "variant"))


def _extract_cores(postings: DataFrame, edits: int) -> DataFrame:
    """Strip the shared segment from each line, then the prefix and suffix common to all lines under its key."""
    without_segment = (
        when(
            col("probe") == probe_index, overlay("line", lit(""), *probe.stretch(edits))
        )
        for probe_index, probe in enumerate(_build_probes(edits))
    )
    remainders = postings.withColumn("line", coalesce(*without_segment))
    key_bounds = remainders.groupBy("key").agg(
        array(F.min("line"), F.max("line")).alias("starts"),
        array(F.min(reverse("line")), F.max(reverse("line"))).alias("ends"),
        greatest(F.min(F.length("line")) - (edits + 1), lit(0)).alias("spare"),
    )
    prefix_length = least(_common_prefix_length(col("starts")), "spare")
    affix_length = least(prefix_length + _common_prefix_length(col("ends")), "spare")
    trim_lengths = key_bounds.select(
        "key", prefix_length.alias("head"), affix_length.alias("cut")
    )
    core_length = F.length("line") - col("cut")
    return remainders.join(enable_skew_join(trim_lengths), "key").select(
        xxhash64("key", "member").alias("member"),
        col("key").alias("scope"),
        col("line").substr(col("head") + 1, core_length).alias("line"),
        core_length.alias("length"),
        "line_id",
        "active",
        "load",
    )


def _common_prefix_length(pair: Column) -> Column:
    """Binary search for the common prefix length of two strings, and hence of all strings that sort between them."""

    def extend_prefix(length: Column, step: Column) -> Column:
        return when(
            F.left(pair[0], length + step) == F.left(pair[1], length + step),
            length + step,
        ).otherwise(length)

    return aggregate(
        lit([1 << bit for bit in reversed(range(30))]), lit(0), extend_prefix
    )


def _verify_candidates(tiles: pa.RecordBatch, edits: int) -> pa.RecordBatch:
    """Return each line's earliest preceding near match among the candidates in its tile."""
    locations = pa.Table.from_struct_array(tiles["place"])
    sort_order = pc.sort_indices(
        locations,
        [(name, "ascending") for name in _LOCATION_COLUMNS],
        null_placement="at_start",
    ).to_numpy()
    rank = np.argsort(sort_order)
    sorted_batch = tiles.take(sort_order)
    lines, (char_counts, parities) = LineBatch(
        sorted_batch["line"].to_pylist()
    ), _compute_sketches(sorted_batch["line"])
    unsorted_parities = parities[rank]

    earliest_match = np.arange(len(tiles))
    distances = np.zeros(len(tiles), np.int32)
    for left, right in iter_tile_pairs(tiles):
        # One edit flips at most four parity bits and changes at most two character counts, by one each.
        passes_parity_filter = (
            np.bitwise_count(unsorted_parities[left] ^ unsorted_parities[right])
            <= 4 * edits
        )
        earlier, later = np.sort(
            [rank[left[passes_parity_filter]], rank[right[passes_parity_filter]]],
            axis=0,
        )
        passes_count_filter = (
            np.abs(char_counts[earlier] - char_counts[later]).sum(axis=1) <= 2 * edits
        )
        needs_verification = passes_count_filter & (earlier < earliest_match[later])
        earlier = earlier[needs_verification]
        later = later[needs_verification]
        pair_distances = lines.distances(earlier, later, edits)
        is_match = (0 < pair_distances) & (pair_distances <= edits)
        np.minimum.at(earliest_match, later[is_match], earlier[is_match])
        is_earliest = is_match & (earlier == earliest_match[later])
        distances[later[is_earliest]] = pair_distances[is_earliest]

    columns = [
        sorted_batch["place"],
        sorted_batch["place"].take(earliest_match),
        pa.array(distances),
    ]
    return pa.record_batch(columns, ["place", "original", "distance"]).filter(
        pc.greater(columns[2], 0)
    )


def _compute_sketches(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's character class histogram and a 64-bit mask of the bigram hash buckets with odd counts.

    A character's class is derived from its last byte.
    """
    data, offsets = flatten_bytes(lines)
    is_last_byte = np.append(data[1:] & 0xC0 != 0x80, True)
    row_ids = np.repeat(np.arange(len(lines)), np.diff(offsets))[is_last_byte]
    characters = data[is_last_byte]
    bin_ids = row_ids * _NUM_CHARACTER_CLASSES + characters % _NUM_CHARACTER_CLASSES
    counts = np.bincount(bin_ids, minlength=len(lines) * _NUM_CHARACTER_CLASSES)

    bigrams = characters.astype(np.uint32) << 8 | np.roll(characters, 1)
    bits = (np.diff(row_ids, prepend=-1) == 0).astype(np.uint64) << (
        bigrams * _BIGRAM_HASH_MULTIPLIER >> 26
    )
    parities = np.bitwise_xor.reduceat(
        bits, np.searchsorted(row_ids, np.arange(len(lines)))
    )
    return counts.astype(np.int16).reshape(len(lines), -1), parities
