"""Near-duplicate detection using an inverted-index self-join on MinHash signature coordinates.

1. Compute a signature for each distinct text and index it by each of its (coordinate, value) pairs.
2. Apply prefix filtering. Two similar texts collide in at least ``threshold`` posting lists, so a text can
   skip its ``threshold - 1`` longest lists and still find every match in the remaining ones, its prefix.
   This removes the posting lists of common phrases from the join, and most texts along with them.
3. For texts that share a prefix list, count collisions across all coordinates using their signatures.
4. Verify the pairs that reach the threshold against their full shingle sets.

Steps 3 and 4 run twice. The first pass compares each text with the most representative text in its posting
lists, which connects most of a large duplicate cluster in linear time. The second pass self-joins the full
lists, skipping pairs that are already connected. No list is truncated, and every candidate edge that could
merge two components is checked.

Large clusters have outliers: copies edited just enough to fall below the similarity threshold. Each would be
compared with the whole cluster. However, a shingle exclusive to one text cannot be in any intersection, so
counting exclusive shingles gives an upper bound on that text's similarity to all others. Texts that cannot
reach the threshold are pruned from the crowded lists before the second pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    first,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from textlens.llm.batches import (
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    sliced_udf,
)
from textlens.llm.columns import digest, doc_id, unpack_row, pack_row, sanitize_text
from textlens.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from textlens.llm.shingles import Shingles
from textlens.llm.staging import Stage, materialize, workspace
from textlens.llm.tiles import deal_into_tiles, map_tiles, iter_tile_pairs
from textlens.runtime import broadcast_if_small, enable_skew_join

# A posting list key is a signature value with its lowest byte replaced by the coordinate index.
_COORDINATE_MASK = 0xFF
# Postings for all coordinates would use more disk than the texts themselves, so count them in batches.
_COORDINATES_PER_BATCH = 32


@dataclass(frozen=True)
class MinHash:
    """Settings for matching texts by Jaccard ``similarity`` over shingles of ``shingle_words`` words.

    There are no false positives. A pair exactly at ``similarity`` is missed with probability at most
    ``miss_rate``, and more similar pairs are missed far less often. A posting list block holds ``block_texts``
    texts or ``block_shingles`` shingles, and a list is crowded if more than ``crowd_outliers`` of its texts are
    outside its main component. These three settings limit per-task memory and work without affecting results.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-6
    block_texts: int = 1024
    block_shingles: int = 400_000
    crowd_outliers: int = 64

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.similarity <= 1
            or not 0 < self.coordinates <= 256
        ):
            raise ValueError(
                "need one or more words, a similarity above 0 and up to 1, and 1 to 256 coordinates"
            )
        if self.threshold < 1:
            raise ValueError("too few coordinates for this similarity and miss rate")

    @property
    def threshold(self) -> int:
        """The highest required collision count that stays within ``miss_rate``, from the binomial CDF."""
        n, p = self.coordinates, self.similarity
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_rate for probability in cdf)

    @property
    def exact_similarity(self) -> tuple[int, int]:
        """``similarity`` as a (numerator, denominator) pair, so rounding errors cannot affect a match."""
        return Fraction(str(self.similarity)).as_integer_ratio()


def mark_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the lowest ``doc_id`` in the document's connected component, and ``kept`` is true
    when that is the document's own id.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle size has a
    single shingle containing all its words. Null, empty and blank texts have no shingles and never match.
    Long texts are not truncated.

    Returns one row per input row. Matching is based on the text, so duplicate rows get identical results.
    A null id is used as ``component_id`` only if the component has no other id. Empty input returns no rows.
    Existing columns with an output column's name are overwritten; all others are preserved.
    """
    return _mark_documents(documents, pack_row(), method)


def near_duplicate_groups(
    documents: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Like :func:`mark_near_duplicates`, but pass through only ``doc_id`` to avoid shuffling the texts."""
    return _mark_documents(documents, struct("doc_id").alias("row"), method)


def drop_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Return the rows :func:`mark_near_duplicates` keeps, deduplicated and with the input schema."""
    rows = documents.select(
        pack_row(), doc_id(), digest(sanitize_text()).alias("digest")
    )
    join_key = struct("doc_id", "digest").alias("identity")
    clustered = rows.drop("row").join(
        _cluster_distinct_texts(documents, method), "digest"
    )
    kept_keys = clustered.filter(col("doc_id").eqNullSafe(_component_id())).select(
        join_key
    )
    return (
        rows.select("row", join_key)
        .join(kept_keys, "identity", "left_semi")
        .dropDuplicates(["identity"])
        .select("row.*")
    )


def _mark_documents(documents: DataFrame, row: Column, method: MinHash) -> DataFrame:
    rows = documents.select(row, doc_id(), digest(sanitize_text()).alias("digest"))
    component = _component_id()
    return unpack_row(
        rows.join(_cluster_distinct_texts(documents, method), "digest"),
        n_shingles=col("n_shingles"),
        component_id=component,
        kept=col("doc_id").eqNullSafe(component),
    )


def _component_id() -> Column:
    return when(col("n_shingles") > 0, col("component_id")).otherwise(col("doc_id"))


def _cluster_distinct_texts(documents: DataFrame, method: MinHash) -> DataFrame:
    """Return ``n_shingles`` and ``component_id`` for each distinct text, keyed by ``digest``."""
    with workspace(documents.sparkSession, "minhash") as stage:
        contents = documents.select(doc_id(), sanitize_text().alias("text")).withColumn(
            "digest", digest(col("text"))
        )
        with workspace(documents.sparkSession, "signatures") as stage_temp:
            signatures = stage_temp(_compute_signatures(contents, method))
            texts = stage(signatures.drop("keys"))
            prefixes = stage(
                _compute_prefixes(signatures, method, stage_temp).join(texts, "node")
            )
        candidates = stage(_join_texts(prefixes, contents, method))

        head_edges = _find_verified_links(
            stage(_build_head_postings(candidates)), candidates, method, stage
        )
        initial_components = connected_components(head_edges, stage)
        clustered = stage(
            _join_components(
                candidates.select("node", "prefix", "typical", "load", "n_shingles"),
                initial_components,
            )
        )
        cross_edges = _find_verified_links(
            _filter_by_shingle_overlap(clustered, candidates, method, stage),
            candidates,
            method,
            stage,
        )
        components = connected_components(initial_components.union(cross_edges), stage)

        assignments = _join_components(
            texts.select("node", "digest", "doc_id", "n_shingles"), components
        )
        component_ids = enable_skew_join(
            assignments.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        )
        return materialize(
            assignments.join(component_ids, "component").select(
                "digest", "n_shingles", "component_id"
            ),
            "text-classes",
        )


def _join_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _compute_signatures(contents: DataFrame, method: MinHash) -> DataFrame:
    """Return one ``node`` per distinct text, with its lowest ``doc_id``, posting list ``keys`` and ``sketch``."""

    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        shingles = Shingles(texts, method.shingle_words)
        values = shingles.signatures(method.coordinates).view(np.int64)
        keys = values & ~_COORDINATE_MASK | np.arange(method.coordinates)
        fields = {
            "n_shingles": pa.array(np.diff(shingles.sets()[1])),
            "keys": to_list_array(
                keys.ravel(), np.arange(len(texts) + 1) * method.coordinates
            ),
            # Keep one byte per value: comparing bytes can overcount collisions but never misses one.
            "sketch": pa.array(
                map(bytes, (values >> 24).astype(np.uint8)), pa.binary()
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    signature_udf = sliced_udf(
        compute_batch_signatures,
        "struct<n_shingles:bigint,keys:array<bigint>,sketch:binary>",
    )
    return (
        contents.select("doc_id", "digest", signature_udf("text").alias("signature"))
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), first("signature").alias("signature"))
        .select(
            monotonically_increasing_id().alias("node"),
            "digest",
            "doc_id",
            "signature.*",
        )
    )


def _compute_prefixes(texts: DataFrame, method: MinHash, stage: Stage) -> DataFrame:
    """Compute each text's ``prefix``, omitting texts whose prefix is empty.

    The prefix holds the keys of the text's posting lists with two or more members, shortest first, excluding
    the ``threshold - 1`` longest. ``typical`` is the sum of the log lengths of the prefix lists. Within a
    duplicate cluster, it is highest for the least edited text.
    """

    def build_shared_postings(start: int) -> DataFrame:
        key = explode(F.slice("keys", start + 1, _COORDINATES_PER_BATCH)).alias("key")
        postings = texts.filter(col("n_shingles") > 0).select("node", key)
        return stage(
            postings.join(
                enable_skew_join(postings.groupBy("key").count().filter("count > 1")),
                "key",
            )
        )

    sorted_lists = sort_array(collect_list(struct("count", "key")))
    prefix_length = F.size("lists") - (method.threshold - 1)
    return (
        reduce(
            DataFrame.union,
            map(
                build_shared_postings,
                range(0, method.coordinates, _COORDINATES_PER_BATCH),
            ),
        )
        .repartition("node")
        .groupBy("node")
        .agg(sorted_lists.alias("lists"))
        .filter(prefix_length > 0)
        .select("node", F.slice("lists", 1, prefix_length).alias("lists"))
        .select(
            "node",
            col("lists.key").alias("prefix"),
            aggregate(
                "lists.count", lit(0.0), lambda acc, length: acc + log(length)
            ).alias("typical"),
        )
    )


def _join_texts(
    candidates: DataFrame, contents: DataFrame, method: MinHash
) -> DataFrame:
    """Join each candidate to its first document's text. The id in the join key avoids skew from exact duplicates."""
    join_key = struct("doc_id", "digest").alias("identity")
    load = greatest(
        lit(1 / method.block_texts),
        least(col("n_shingles") / method.block_shingles, lit(1)),
    )
    keyed_candidates = candidates.select(
        join_key,
        "node",
        "prefix",
        "typical",
        "n_shingles",
        "sketch",
        load.alias("load"),
    )
    matched_texts = contents.select(join_key, "text").join(
        broadcast_if_small(keyed_candidates.select("identity")), "identity", "semi"
    )
    return keyed_candidates.join(
        matched_texts.dropDuplicates(["identity"]), "identity"
    ).drop("identity")


def _build_head_postings(candidates: DataFrame) -> DataFrame:
    """Build postings that pair each text only with its head, the highest-``typical`` text in its prefix lists."""
    postings = candidates.select(
        explode("prefix").alias("key"), struct("typical", "node", "load").alias("own")
    )
    heads = postings.groupBy("key").agg(F.max("own").alias("head"))
    with_heads = postings.join(enable_skew_join(heads), "key")
    pairs = (
        with_heads.groupBy("own")
        .agg(F.max("head").alias("head"))
        .filter("own.node != head.node")
    )
    endpoints = (
        struct(f"{end}.node", f"{end}.load", lit(end == "head").alias("active"))
        for end in ("own", "head")
    )
    head_postings = pairs.select(
        col("head.node").alias("key"), inline(array(*endpoints))
    )
    return head_postings.distinct().withColumn("component", col("node"))


def _build_prefix_postings(texts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build prefix postings, marking members inactive if already connected to the list's highest-``typical`` text."""
    postings = texts.withColumn("key", explode("prefix")).drop("prefix")
    list_stats = postings.groupBy("key").agg(
        max_by("component", "typical").alias("main"), *extra_aggs
    )
    return postings.join(enable_skew_join(list_stats), "key").withColumn(
        "active", col("component") != col("main")
    )


def _filter_by_shingle_overlap(
    texts: DataFrame, candidates: DataFrame, method: MinHash, stage: Stage
) -> DataFrame:
    """Return prefix postings, pruning texts that share too few shingles to match even a list's smallest member.

    Exclusive shingles are counted only among members of crowded lists, so the bound applies to any list made
    up entirely of those members.
    """
    columns = ["key", "node", "load", "active", "component"]
    postings = stage(_build_prefix_postings(texts).select(columns))
    hot_keys = stage(
        postings.filter("active")
        .groupBy("key")
        .count()
        .filter(col("count") > method.crowd_outliers)
    )
    if hot_keys.isEmpty():
        return postings
    hot_nodes = stage(postings.join(hot_keys, "key", "semi").select("node").distinct())
    exclusive_counts = _count_exclusive_shingles(
        candidates.join(broadcast_if_small(hot_nodes), "node", "semi"), method
    )
    with_counts = stage(
        texts.join(
            hot_nodes.join(exclusive_counts, "node", "left").fillna(0), "node", "left"
        )
    )

    all_counted = count("private") == count("*")
    with_min_size = _build_prefix_postings(
        with_counts, when(all_counted, F.min("n_shingles")).alias("smallest")
    )
    (numerator, denominator), max_overlap = method.exact_similarity, col(
        "n_shingles"
    ) - col("private")
    can_match = max_overlap * denominator >= numerator * (
        col("private") + greatest("smallest", max_overlap)
    )
    return stage(
        with_min_size.filter(col("smallest").isNull() | can_match).select(columns)
    )


def _count_exclusive_shingles(texts: DataFrame, method: MinHash) -> DataFrame:
    """Count the shingles exclusive to each ``node`` within ``texts``. Hash collisions can only lower the count."""

    def hash_shingles(batch: pa.Array) -> pa.Array:
        hashes, offsets = Shingles(batch, method.shingle_words).hashes()
        return to_list_array(hashes.view(np.int64), offsets)

    node_shingles = texts.select(
        "node",
        explode_outer(sliced_udf(hash_shingles, "array<bigint>")("text")).alias(
            "shingle"
        ),
    )
    node_ranges = node_shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    )
    return (
        node_ranges.filter(col("node") == col("last"))
        .groupBy("node")
        .agg(count("*").alias("private"))
    )


def _find_verified_links(
    postings: DataFrame, candidates: DataFrame, method: MinHash, stage: Stage
) -> DataFrame:
    """Return enough verified edges to connect all matching components in the staged posting lists.

    Text is shuffled only for members of candidate pairs.
    """
    signatures = candidates.select("node", "prefix", "n_shingles", "sketch")
    members = deal_into_tiles(postings, "node").join(signatures, "node")
    earlier_keys = F.slice(
        "prefix", 1, greatest(array_position("prefix", col("key")) - 1, lit(0))
    )
    candidate_pairs = map_tiles(
        members.withColumn("earlier", earlier_keys).drop("prefix", "key"),
        lambda tiles: _find_candidate_pairs(tiles, method),
        "tile bigint, side int, node bigint, component bigint, partners array<bigint>",
    )
    with_texts = candidates.select("node", "text").join(
        broadcast_if_small(stage(candidate_pairs)), "node"
    )
    return map_tiles(
        with_texts, lambda tiles: _verify_candidates(tiles, method), EDGE_SCHEMA
    )


def _find_candidate_pairs(tiles: pa.RecordBatch, method: MinHash) -> pa.RecordBatch:
    """Return the rows in any candidate pair, with each pair's right node listed in the left row's ``partners``."""
    component = tiles["component"].to_numpy()
    size = tiles["n_shingles"].to_numpy()
    threshold = method.threshold
    sketches = flatten_bytes(tiles["sketch"])[0].reshape(len(tiles), -1)
    keys, offsets = flatten_lists(tiles["earlier"])
    earlier_keys = np.zeros(sketches.shape, np.int64)
    earlier_keys[
        np.repeat(np.arange(len(tiles)), np.diff(offsets)), keys & _COORDINATE_MASK
    ] = keys
    has_earlier = earlier_keys != 0

    pairs = [np.empty((2, 0), np.int64)]
    for left, right in iter_tile_pairs(tiles):
        smaller = np.minimum(size[left], size[right])
        larger = np.maximum(size[left], size[right])
        is_eligible = (component[left] != component[right]) & (
            smaller + 1 > method.similarity * larger
        )
        left = left[is_eligible]
        right = right[is_eligible]
        collisions = sketches[left] == sketches[right]
        # Skip pairs that also share a shorter posting list; they are handled there.
        coordinate = (collisions & has_earlier[left] & has_earlier[right]).argmax(
            axis=1
        )
        shares_earlier_key = has_earlier[left, coordinate] & (
            earlier_keys[left, coordinate] == earlier_keys[right, coordinate]
        )
        is_candidate = ~shares_earlier_key & (
            np.count_nonzero(collisions, axis=1) >= threshold
        )
        pairs.append(np.stack([left[is_candidate], right[is_candidate]]))

    left, right = np.concatenate(pairs, axis=1)
    partners = to_list_array(
        tiles["node"].take(right),
        lengths_to_offsets(np.bincount(left, minlength=len(tiles))),
    )
    members = tiles.select(["tile", "side", "node", "component"]).append_column(
        "partners", partners
    )
    return members.take(np.union1d(left, right))


def _verify_candidates(tiles: pa.RecordBatch, method: MinHash) -> pa.RecordBatch:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs whose components are already merged."""
    shingles, offsets = Shingles(tiles["text"], method.shingle_words).sets()
    nodes = tiles["node"].to_pylist()
    shingle_sets = dict(zip(nodes, np.split(shingles, offsets[1:-1])))
    components = dict(zip(nodes, tiles["component"].to_pylist()))
    numerator, denominator = method.exact_similarity

    union_find = UnionFind()
    shingle_mask = np.zeros(shingles.max() + 1, bool)
    for node, partners in zip(nodes, tiles["partners"]):
        shingle_mask[shingle_sets[node]] = True
        for partner in partners.values.to_numpy().tolist():
            if union_find.root(components[node]) != union_find.root(
                components[partner]
            ):
                overlap = int(np.count_nonzero(shingle_mask[shingle_sets[partner]]))
                if overlap * denominator >= numerator * (
                    len(shingle_sets[node]) + len(shingle_sets[partner]) - overlap
                ):
                    union_find.unite(components[node], components[partner])
        shingle_mask[shingle_sets[node]] = False
    return union_find.links()
