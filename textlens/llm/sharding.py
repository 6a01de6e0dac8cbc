"""Evenly sized shards that co-locate linked documents, using balanced label propagation.

Identical texts form one node. Nodes start in shards of nearly equal byte size. In each round, every linked
node looks up its neighbours' shards and proposes the move that most reduces the edge cut. Proposals are
aggregated into move groups (the ``lot`` column), which are approved in order of gain per byte as long as
every shard stays within its quota (based on Ugander and Backstrom, 2013). Only these aggregates are
collected to the driver, and their count is bounded by a function of the number of shards.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    crc32,
    floor,
    inline,
    least,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from textlens.llm.columns import doc_id, sanitize_text
from textlens.llm.staging import Stage, materialize, workspace
from textlens.runtime import get_shuffle_partitions, enable_skew_join

_CELLS_PER_SHARD = 256
_BUCKETS_PER_GAIN = 4096
_NUM_GAIN_CLASSES = 4


def link_by_longest_line(documents: DataFrame, min_length: int = 80) -> DataFrame:
    """Link each document to the lowest ``doc_id`` with the same longest line.

    Versions of the same text usually share their longest line. Lines shorter than ``min_length`` code points,
    null ids and null texts produce no links.
    """
    lines = transform(
        split(sanitize_text(), "\n"), lambda line: struct(length(line), xxhash64(line))
    )
    longest = array_max(lines).cast("struct<length:int,line:bigint>")
    line_keys = materialize(
        documents.select(doc_id(), longest.alias("longest")).select(
            "doc_id", "longest.*"
        ),
        "longest-lines",
    )
    line_keys = line_keys.filter(col("length") >= min_length)
    min_ids = line_keys.groupBy("line").agg(F.min("doc_id").alias("other_id"))
    return (
        line_keys.join(enable_skew_join(min_ids), "line")
        .filter("doc_id != other_id")
        .select("doc_id", "other_id")
    )


def assign_shards(
    documents: DataFrame,
    links: DataFrame,
    shards: int = 8,
    tolerance: float = 0.01,
    rounds: int = 4,
) -> DataFrame:
    """Assign every document a ``shard`` and a ``slot`` within it, both numbered consecutively from 0.

    ``links`` has ``doc_id`` and ``other_id``. Links are undirected, duplicates add weight, and links to
    null or unknown ids are ignored. Also returns ``size`` (the text's UTF-8 bytes plus one) and ``text_crc32``.
    No move takes a shard further than ``tolerance`` from the mean size. Identical texts stay together unless
    they overflow a shard, in which case they are split across as few shards as the quotas allow.

    Null texts are treated as empty. A text larger than the mean shard size gets its own shard. Every row is
    assigned, including duplicates and rows with null ids, and ties go to the lower shard number. Empty input
    returns no rows. Other columns are ignored.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    spark = documents.sparkSession
    doc_stats = documents.select(doc_id(), sanitize_text().alias("text")).select(
        "doc_id",
        (octet_length("text").cast("bigint") + 1).alias("size"),
        crc32("text").alias("text_crc32"),
        xxhash64("text").alias("node"),
        xxhash64(coalesce("doc_id", monotonically_increasing_id())).alias("draw"),
    )
    with workspace(spark, "sharding") as stage:
        initial_df, loads = _assign_initial_shards(stage(doc_stats), shards, tolerance)
        labels = _propagate_labels(
            initial_df, links, _ShardQuotas(loads, tolerance), rounds, stage
        )
        assigned_df = initial_df.join(
            labels.select("node", col("shard").alias("final")), "node", "left"
        )
        assigned_df = materialize(
            assigned_df.withColumn("shard", coalesce("final", "shard")).drop(
                "node", "final"
            ),
            "shards",
        )
    return _with_slots(assigned_df, shards).select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )


def _assign_initial_shards(
    df: DataFrame, shards: int, tolerance: float
) -> tuple[DataFrame, list[int]]:
    """Return the rows with an initial ``shard`` column, and the size of each shard in bytes.

    Rows are assigned by bucket (``owner``, ``crate``), each sized to a fixed fraction of the total bytes. Small
    nodes are hashed into shared buckets, while a large node gets dedicated ones. This limits the number of buckets
    to a few hundred per shard.
    """
    num_buckets = shards * _CELLS_PER_SHARD
    bucket_size = (df.agg(F.sum("size")).first()[0] or 1) / num_buckets
    large_nodes = (
        df.groupBy("node")
        .agg(ceil(F.sum("size") / bucket_size).alias("crates"))
        .filter("crates > 1")
        .toArrow()
    )
    is_large = col("crates").isNotNull()
    bucketed_df = df.join(
        broadcast(df.sparkSession.createDataFrame(large_nodes)), "node", "left"
    ).withColumns(
        {
            "owner": when(is_large, col("node")).otherwise(
                pmod("node", lit(num_buckets))
            ),
            "crate": when(is_large, pmod("draw", "crates")).otherwise(0),
        }
    )
    buckets = (
        bucketed_df.groupBy("owner", "crate")
        .agg(F.sum("size").alias("bytes"))
        .toArrow()
        .sort_by("crate")
    )
    shard_ids, loads = _assign_buckets_to_shards(
        buckets["owner"].to_pylist(), buckets["bytes"].to_pylist(), shards, tolerance
    )
    bucket_shards = df.sparkSession.createDataFrame(
        buckets.append_column("shard", pa.array(shard_ids, pa.int32()))
    )
    # Re-key large nodes by shard so that the parts of a split node move independently.
    node = when(is_large, xxhash64("node", "shard")).otherwise(col("node"))
    assigned_df = bucketed_df.join(
        broadcast(bucket_shards), ["owner", "crate"]
    ).withColumn("node", node)
    return assigned_df.select(*df.columns, "shard"), loads


def _assign_buckets_to_shards(
    owners: list[int], sizes: list[int], shards: int, tolerance: float
) -> tuple[list[int], list[int]]:
    """Return the shard of each bucket and the size of each shard in bytes.

    Owners are assigned greedily, largest first, to the least-loaded shard. An owner that would exceed the shard's
    quota only fills it to the mean, and its remaining buckets overflow to the next least-loaded shard.
    """
    buckets_by_owner = defaultdict(list)
    mean = sum(sizes) / shards
    for bucket, owner in enumerate(owners):
        buckets_by_owner[owner].append(bucket)
    owner_sizes = {
        owner: sum(sizes[bucket] for bucket in buckets)
        for owner, buckets in buckets_by_owner.items()
    }

    shard_ids = [0] * len(sizes)
    load_heap = [(0, shard) for shard in range(shards)]
    for owner in sorted(owner_sizes, key=lambda owner: (-owner_sizes[owner], owner)):
        pending = buckets_by_owner[owner]
        remaining_bytes = owner_sizes[owner]
        while pending:
            load, shard = load_heap[0]
            capacity = (
                remaining_bytes
                if load + remaining_bytes <= mean * (1 + tolerance)
                else mean - load
            )
            assigned_bytes = 0
            while pending and (
                not assigned_bytes or assigned_bytes + sizes[pending[-1]] <= capacity
            ):
                assigned_bytes += sizes[pending[-1]]
                shard_ids[pending.pop()] = shard
            remaining_bytes -= assigned_bytes
            heapq.heapreplace(load_heap, (load + assigned_bytes, shard))
    return shard_ids, [
        load for load, _ in sorted(load_heap, key=lambda entry: entry[1])
    ]


class _ShardQuotas:
    """Tracks each shard's size in bytes and enforces the size bounds on moves."""

    def __init__(self, loads: Sequence[int], tolerance: float):
        self.loads = list(loads)
        mean = sum(loads) / len(loads)
        self._least = mean * (1 - tolerance)
        self._most = mean * (1 + tolerance)

    def grant(self, move_groups: Sequence[Row]) -> list[int]:
        """Apply the move groups that fit the quotas and return their ids.

        Rejected groups are retried, since other moves may have freed capacity.
        """
        approved_ids = []
        pending = sorted(
            move_groups, key=lambda group: (-group.gain / group.size, group.lot)
        )
        while True:
            rejected = []
            for group in pending:
                if (
                    self.loads[group.shard] - group.size >= self._least
                    and self.loads[group.target] + group.size <= self._most
                ):
                    self.loads[group.shard] -= group.size
                    self.loads[group.target] += group.size
                    approved_ids.append(group.lot)
                else:
                    rejected.append(group)
            if len(rejected) == len(pending):
                return approved_ids
            pending = rejected


def _propagate_labels(
    df: DataFrame, links: DataFrame, quotas: _ShardQuotas, rounds: int, stage: Stage
) -> DataFrame:
    """Run label propagation and return the final ``shard`` of every linked ``node``."""
    nodes = enable_skew_join(df.groupBy("doc_id").agg(F.min("node").alias("node")))
    pairs = (
        links.select("doc_id", "other_id")
        .join(nodes, "doc_id")
        .join(nodes.toDF("other_id", "other"), "other_id")
    )
    both_directions = array(
        struct("node", "other"),
        struct(col("other").alias("node"), col("node").alias("other")),
    )
    edges = stage(
        pairs.filter(col("node") != col("other")).select(inline(both_directions))
    )
    node_sizes = df.groupBy("node").agg(
        F.sum("size").alias("size"), F.min("shard").alias("shard")
    )
    labels = stage(node_sizes.join(edges.select("node").distinct(), "node"))

    idle_rounds = 0
    for round_index in range(rounds):
        proposals = stage(_propose_moves(labels, edges, len(quotas.loads), round_index))
        move_groups = proposals.filter(col("lot").isNotNull()).groupBy(
            "lot", "shard", "target"
        )
        approved_ids = quotas.grant(
            move_groups.agg(
                F.sum("size").alias("size"), F.sum("gain").alias("gain")
            ).collect()
        )
        idle_rounds = 0 if approved_ids else idle_rounds + 1
        if idle_rounds == 2:
            break
        approved_df = df.sparkSession.createDataFrame(
            pa.table({"granted": pa.array(approved_ids, pa.int64())})
        )
        shard = when(col("granted").isNotNull(), col("target")).otherwise(col("shard"))
        decisions = proposals.join(
            broadcast(approved_df), col("lot") == col("granted"), "left"
        )
        labels = decisions.select("node", "size", shard.alias("shard"))
    return labels


def _propose_moves(
    labels: DataFrame, edges: DataFrame, shards: int, round_index: int
) -> DataFrame:
    """Add each node's best ``target`` shard, its edge-cut ``gain``, and its move group ``lot`` if it proposes a move.

    A node that may not move to its best shard in this round stays put rather than falling back to the second best.
    """
    votes = (
        edges.join(
            labels.select(col("node").alias("other"), col("shard").alias("target")),
            "other",
        )
        .groupBy("node", "target")
        .count()
    )
    shard = col("shard")
    target = col("target")
    count = col("count")
    is_allowed = _is_move_allowed(shard, target, shards, round_index)
    best = F.max(struct(count, is_allowed, (-target).alias("negated")))
    current_shard_votes = F.sum(when(target == shard, count).otherwise(0))
    candidates = labels.join(votes, "node").groupBy("node", "size", "shard")
    proposals = candidates.agg(
        (-best["negated"]).alias("target"),
        (best["count"] - current_shard_votes).alias("gain"),
    )

    num_buckets = max(1, _BUCKETS_PER_GAIN // shards**2)
    shard_pair = shard.cast("bigint") * shards + target
    gain_class = least(floor(log2("gain")), lit(_NUM_GAIN_CLASSES - 1))
    group_id = (shard_pair * _NUM_GAIN_CLASSES + gain_class) * num_buckets + pmod(
        xxhash64("node", lit(round_index)), lit(num_buckets)
    )
    return proposals.withColumn("lot", when(is_allowed & (col("gain") > 0), group_id))


def _is_move_allowed(
    shard: Column, target: Column, shards: int, round_index: int
) -> Column:
    """Return whether a node may move from ``shard`` to ``target`` in this round.

    Nodes move forward around the ring of shards in even rounds and backward in odd ones, so neighbours do not swap.
    Between opposite shards, half of the nodes may move in either direction, as a one-way flow would soon hit the quotas.
    """
    doubled_distance = 2 * pmod(
        target - shard if round_index % 2 == 0 else shard - target, lit(shards)
    )
    return when(
        doubled_distance == shards, F.hash("node", lit(round_index)) < 0
    ).otherwise(doubled_distance.between(1, shards))


def _with_slots(assigned_df: DataFrame, shards: int) -> DataFrame:
    """Add a ``slot`` column that numbers each shard's rows in pseudorandom order.

    Each shard is salted into stripes that are numbered in parallel, then offset by their cumulative row counts.
    """
    num_stripes = max(1, 8 * get_shuffle_partitions(assigned_df.sparkSession) // shards)
    striped_df = assigned_df.withColumn("stripe", pmod("draw", lit(num_stripes)))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("stripe")
    )
    stripe_offsets = (
        striped_df.groupBy("shard", "stripe")
        .count()
        .withColumn("base", cumulative_count - col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "stripe").orderBy("draw", "text_crc32", "size")
    )
    return striped_df.join(broadcast(stripe_offsets), ["shard", "stripe"]).withColumn(
        "slot", col("base") + row_number - 1
    )
