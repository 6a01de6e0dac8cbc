"""Pack documents into fixed-length training sequences and report the optimality gap.

Chunks are hash-partitioned into pools of bounded size, and each pool is packed with best-fit decreasing.
Dual feasible functions (Fekete and Schepers, 2001) give a lower bound on the number of sequences per pool.
A pool that reaches its bound is provably optimal and is finalized. In the remaining pools, sequences with
spare capacity are repartitioned into new pools and repacked. The new packing is accepted only if it uses
fewer sequences.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from textlens.llm.batches import (
    map_batches,
    lengths_to_offsets,
    cache_per_worker,
    positions_within_groups,
    iter_slices,
)
from textlens.llm.columns import doc_id, unpack_row, pack_row, sanitize_text
from textlens.llm.staging import materialize, workspace
from textlens.llm.tokenizing import Encoder, IdFormat

SEQUENCE_LENGTH = 2048

_PLACEMENT_SCHEMA = "piece_id bigint, length bigint, sequence_id bigint, offset bigint, gap bigint, is_open boolean"
_ROUNDING_STEPS = range(1, 21)


def chunk_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    ids_as: IdFormat = IdFormat.LIST,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids``. Only a document's first chunk can be shorter than ``capacity``.

    A null or empty text yields one chunk containing only ``end_id``, and long texts are not truncated. Rows
    are chunked independently, including duplicates and rows with a null id. Other columns are ignored.
    """
    get_encoder = cache_per_worker(documents.sparkSession, Encoder, tokenizer.to_str())

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_slices(batch["text"]):
                doc_ids = batch["doc_id"].slice(row_offset, len(texts))
                yield _build_chunk_batch(
                    doc_ids,
                    *get_encoder().encode_documents(texts, end_id),
                    capacity,
                    ids_as,
                )
                row_offset += len(texts)

    texts = documents.select(doc_id(), sanitize_text().alias("text"))
    return map_batches(
        texts,
        chunk_batches,
        f"doc_id bigint, piece int, start bigint, length bigint, ids {ids_as}",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pool_size: int = 50_000,
    exchanges: int = 2,
) -> DataFrame:
    """Bin-pack rows by their ``length`` column into sequences of at most ``capacity`` tokens.

    Adds ``sequence_id`` (arbitrary values), ``offset`` (contiguous from 0) and ``gap``, the number of
    sequences by which the chunk's last pool exceeded its lower bound. A gap of 0 proves that pool optimal.
    Each pool holds about ``pool_size`` chunks, and at most ``exchanges`` repacking rounds follow the first.
    These rounds shuffle only lengths and placement metadata.

    Every row, including duplicates, is assigned exactly once, and chunks of equal length keep their input
    order. A null length is treated as 0. A negative length or one above ``capacity`` raises ``ValueError``.
    Empty input returns no rows. Existing columns with an output column's name are overwritten; all others
    are preserved.
    """
    indexed_chunks = materialize(
        chunks.select(pack_row(), monotonically_increasing_id().alias("piece_id")),
        "pieces",
    )
    length = coalesce(col("row.length"), lit(0)).cast("bigint")
    placements = indexed_chunks.select(
        "piece_id",
        length.alias("length"),
        col("piece_id").alias("sequence_id"),
        lit(0).cast("bigint").alias("offset"),
        lit(0).cast("bigint").alias("gap"),
        (length < capacity).alias("is_open"),
    )
    if placements.filter(~col("length").between(0, capacity)).count():
        raise ValueError(f"every length must be from 0 to {capacity}")

    with workspace(chunks.sparkSession, "packing") as stage:
        finalized = []
        for iteration in range(exchanges + 1):
            num_pools = math.ceil(placements.filter("is_open").count() / pool_size)
            if not num_pools:
                break
            finalized.append(placements.filter(~col("is_open")))
            pool_id = pmod(xxhash64("sequence_id", lit(iteration)), lit(num_pools))
            pools = (
                placements.filter("is_open").withColumn("pool", pool_id).groupBy("pool")
            )
            placements = stage(
                pools.applyInArrow(
                    lambda table: _repack(table, capacity), _PLACEMENT_SCHEMA
                )
            )
            if num_pools == 1:
                break
        plan = materialize(
            reduce(DataFrame.union, finalized, placements).drop("length", "is_open"),
            "packing-plan",
        )
    packed = indexed_chunks.join(plan.hint("shuffle_hash"), "piece_id")
    return unpack_row(
        packed, **{name: col(name) for name in ("sequence_id", "offset", "gap")}
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``."""
    members = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    ids = col("members.ids")
    return (
        packed.groupBy("sequence_id")
        .agg(members)
        .select(
            "sequence_id",
            aggregate(
                F.slice(ids, 2, size(ids)),
                ids[0],
                lambda acc, chunk_ids: concat(acc, chunk_ids),
            ).alias("ids"),
            col("members.doc_id").alias("doc_ids"),
            col("members.offset").alias("offsets"),
        )
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin it fits in. Return the bin index and offset of each item."""
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    bin_ids, offsets, num_bins = [], [], 0
    for length in lengths:
        index = bisect_left(free_sizes, length)
        if index == len(free_sizes):
            free_size = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            free_size = free_sizes[index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[index]
        bin_ids.append(bin_id)
        offsets.append(capacity - free_size)
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return np.array(bin_ids), np.array(offsets)


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``, which must not be empty.

    A dual feasible function maps lengths that fit in one bin to lengths that still fit, so the mapped total
    bounds the bin count. This returns the tightest bound over two families and their compositions: one drops
    lengths below a threshold and rounds their complements up, and the other rounds down to discrete steps.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.union1d(sizes, capacity - sizes + 1)
    thresholds = np.append(thresholds[2 * thresholds <= capacity], 0)
    medium_start = np.searchsorted(sizes, thresholds)
    large_start = np.searchsorted(sizes, capacity - thresholds, "right")
    num_large = len(lengths) - lengths_to_offsets(counts)[large_start]

    def compute_bound(mapped_sizes: np.ndarray, mapped_capacity: int) -> int:
        prefix_sums = lengths_to_offsets(mapped_sizes * counts)
        return int(
            (
                num_large
                - (prefix_sums[medium_start] - prefix_sums[large_start])
                // mapped_capacity
            ).max()
        )

    def round_sizes(k: int) -> np.ndarray:
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        return np.where(remainder == 0, sizes * k, steps * capacity)

    return max(
        1,
        compute_bound(sizes, capacity),
        *(compute_bound(round_sizes(k), k * capacity) for k in _ROUNDING_STEPS),
    )


def _build_chunk_batch(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
    ids_as: IdFormat,
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets)
    chunk_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_index = positions_within_groups(chunk_counts)
    ends = (
        doc_lengths[doc_index] - (chunk_counts[doc_index] - 1 - chunk_index) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": ids_as.column(ids, lengths_to_offsets(ends - starts)),
        }
    )


def _repack(pool: pa.Table, capacity: int) -> pa.Table:
    """Repack a pool of whole sequences if that reduces the sequence count, reusing the existing sequence ids."""
    pool = pool.sort_by([("length", "descending"), ("piece_id", "ascending")])
    lengths = pool["length"].to_numpy()
    sequence_ids, old_bins = np.unique(
        pool["sequence_id"].to_numpy(), return_inverse=True
    )
    bins, offsets = best_fit(lengths.tolist(), capacity)
    if bins.max() >= old_bins.max():
        bins = old_bins
        offsets = pool["offset"].to_numpy()
    gap = bins.max() + 1 - bin_count_lower_bound(lengths, capacity)
    has_free_space = np.bincount(bins, lengths)[bins] < capacity
    return pa.table(
        {
            "piece_id": pool["piece_id"],
            "length": lengths,
            "sequence_id": sequence_ids[bins],
            "offset": offsets,
            "gap": np.full(len(pool), gap),
            "is_open": has_free_space & (gap > 0),
        }
    )
