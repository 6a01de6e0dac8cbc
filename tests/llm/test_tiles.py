from collections import Counter
from itertools import combinations

import pyarrow as pa

from tests.frames import create_df
from textlens.llm.tiles import _rebatch_by_tile, deal_into_tiles, iter_tile_pairs


def test_bounded_tiles_yield_each_pair_with_an_active_member_once(spark):
    list_shapes = [(1, 1), (0, 5), (2, 2), (1, 2), (45, 45), (3, 73), (25, 58)]
    posting_lists = [
        [(key * 1000 + n, n < num_active) for n in range(size)]
        for key, (num_active, size) in enumerate(list_shapes)
    ]
    rows = [
        (key, member, active, 0.1)
        for key, members in enumerate(posting_lists)
        for member, active in members
    ]
    postings_df = create_df(
        spark, rows, "key bigint, member bigint, active boolean, load double"
    )
    tiled_table = (
        deal_into_tiles(postings_df, "member")
        .toArrow()
        .sort_by([("tile", "ascending"), ("side", "ascending")])
    )

    pairs = []
    for batch in _rebatch_by_tile(
        iter(pa.Table.to_batches(tiled_table, max_chunksize=7))
    ):
        members = batch["member"].to_numpy()
        pairs += [
            tuple(sorted(pair))
            for left, right in iter_tile_pairs(batch)
            for pair in zip(members[left], members[right])
        ]
    assert sorted(pairs) == [
        (a, b)
        for postings in posting_lists
        for (a, a_active), (b, b_active) in combinations(postings, 2)
        if a_active or b_active
    ]
    assert max(Counter(tiled_table["tile"].to_pylist()).values()) <= 32


def test_long_posting_list_with_one_active_member_is_split_into_small_tiles(spark):
    postings_df = spark.range(4_001).selectExpr(
        "0L AS key", "id AS member", "id = 0 AS active", "1 / 1024 AS load"
    )
    tile_sizes = [
        size
        for _, size in deal_into_tiles(postings_df, "member")
        .groupBy("tile")
        .count()
        .collect()
    ]
    assert max(tile_sizes) < 128 and sum(tile_sizes) == 4_000 + len(tile_sizes)
