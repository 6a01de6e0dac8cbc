import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.compare import assert_same_rows
from tests.test_matching import generate_clustered_vectors, vectors
from textlens.operators import matching, neighbours, shelving
from textlens.operators.matching import Ranking
from textlens.operators.neighbours import VectorIndex
from textlens.operators.pruning import TopNBuffer, search_blocks
from textlens.operators.quantization import ProductQuantizer, unit_rows
from textlens.runtime import measure_size

ITEMS = generate_clustered_vectors(6_000, 2)
# Include duplicates, a zero vector, and distinct vectors whose scores tie at six decimal places.
ITEMS[::10], ITEMS[1], ITEMS[5:400:10] = (
    ITEMS[0],
    0,
    30 * ITEMS[2] + 1e-11 * ITEMS[6:400:10],
)


def brute_force_top_n(queries, items, n=10, higher_id_first=True):
    tie_breakers = np.arange(len(items)) * (-1 if higher_id_first else 1)
    scores = enumerate(queries @ items.T)
    return [
        (query, rank, item, row[item])
        for query, row in scores
        for rank, item in brute_force.top_n(row, tie_breakers, n)
    ]


def collect_matches(matches_df):
    return matches_df.select("probe", "rank", "item", "score").collect()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index"))
    tuning_df = vectors(spark, "probe", generate_clustered_vectors(300, 3))
    VectorIndex.build(
        vectors(spark, "item", ITEMS), Ranking("item"), path, tuning_df, shelf_rows=250
    )
    return path


@settings(deadline=None, max_examples=200)
@given(
    st.integers(0, 10**6),
    st.integers(1, 300),
    st.integers(1, 12),
    st.sampled_from([1e-4, 1.0, 1e3]),
)
def test_pruned_search_matches_brute_force_for_any_cell_assignment(
    seed, num_items, n, scale
):
    rng = np.random.default_rng(seed)
    # A small value range produces many ties, zero vectors, opposite vectors and all-negative top-N lists.
    queries = rng.integers(-2, 3, (9, 3)) * scale
    items = rng.integers(-1, 3, (num_items, 3)) / 256
    top_n = TopNBuffer(np.full(9, -np.inf), n, -np.arange(num_items))
    search_blocks(queries, items, rng.integers(0, 1 + seed % 40, num_items), top_n)
    expected = {
        (query, item) for query, _, item, _ in brute_force_top_n(queries, items, n)
    }
    assert set(zip(*top_n.pairs()[:2])) == expected


def test_quantizer_uses_one_byte_per_four_dimensions_with_low_reconstruction_error():
    sample = np.random.default_rng(0).normal(size=(5_000, 10))
    quantizer = ProductQuantizer.from_matrix(ProductQuantizer.fit(sample).to_matrix())
    codes = quantizer.encode(sample[-500:])
    assert (
        codes.nbytes == 500 * 3
        and np.mean((quantizer.decode(codes) - sample[-500:]) ** 2) < 0.12
    )


def test_exact_search_matches_brute_force_and_prunes_most_pairs(spark, folder):
    queries = generate_clustered_vectors(200, 1)
    index = VectorIndex(spark, folder)
    queries[0], queries[1], queries[2], queries[3] = 0, ITEMS[0], ITEMS[2], queries[4]
    assert_same_rows(
        collect_matches(index.exact(vectors(spark, "probe", queries))),
        brute_force_top_n(queries, ITEMS),
    )
    assert index.pairs_scored.value < 0.1 * len(queries) * len(ITEMS)


def test_large_query_batch_uses_temporary_index_with_tiled_partitions(
    spark, monkeypatch, nothing_is_broadcast
):
    monkeypatch.setattr(neighbours, "INDEX_FROM", 100)
    monkeypatch.setattr(matching, "TILE_ROWS", 150)
    monkeypatch.setattr(matching, "match_stored", None)
    points, _ = unit_rows(generate_clustered_vectors(400, 4))
    input_dfs = vectors(spark, "probe", points), vectors(spark, "item", points)
    matches_df = neighbours.exact_matches(
        *input_dfs, Ranking("item", 3, higher_id_first=False)
    )
    assert_same_rows(
        collect_matches(matches_df),
        brute_force_top_n(points, points, 3, higher_id_first=False),
    )


def test_approximate_search_reuses_index_and_meets_recall_target(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(shelving, "write_shelves", None)
    monkeypatch.setattr(shelving, "tune", None)
    queries = generate_clustered_vectors(500, 5)
    index = VectorIndex(spark, folder)
    matches = (
        index.approximate(vectors(spark, "probe", queries))
        .orderBy("probe", "rank")
        .toArrow()
    )
    scores = queries @ ITEMS.T
    matched_ids = matches["item"].to_numpy().reshape(500, 10)
    true_scores = np.take_along_axis(scores, matched_ids, axis=1)
    np.testing.assert_allclose(
        matches["score"].to_numpy(), true_scores.ravel(), atol=1e-9
    )
    assert np.mean(true_scores >= np.sort(scores)[:, -10, None] - 1e-6) >= 0.9
    assert (
        index.settings["recall"] >= neighbours.RECALL
        and index.pairs_scored.value < 0.15 * scores.size
    )


def test_search_prunes_partitions_and_ranks_codes_without_reading_vectors(
    spark, folder, monkeypatch
):
    plans = []
    score_in_tiles = matching.score_in_tiles

    def spy_score_in_tiles(queries_df, items_df, *args):
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                items_df._jdf.queryExecution(), "formatted"
            )
        )
        return score_in_tiles(queries_df, items_df, *args)

    monkeypatch.setattr(matching, "score_in_tiles", spy_score_in_tiles)
    assert (
        VectorIndex(spark, folder)
        .approximate(vectors(spark, "probe", generate_clustered_vectors(1, 6)), n=3)
        .count()
        == 3
    )
    num_partitions = sum(
        name.startswith("_shelf=") for _, names, _ in os.walk(folder) for name in names
    )
    for plan in plans:
        assert (
            re.search(r"PartitionFilters: \[(.*_shelf.*)]", plan)[1].count(",")
            < num_partitions / 2
        )
    assert ["vector" in re.search("ReadSchema.*", plan)[0] for plan in plans] == [
        False,
        True,
    ]


def test_rejects_overwrite_missing_index_and_n_above_limit(spark, folder, tmp_path):
    queries_df = vectors(spark, "probe", ITEMS[:2])
    with pytest.raises(FileExistsError):
        VectorIndex.build(queries_df, Ranking("probe"), folder)
    with pytest.raises(FileNotFoundError):
        VectorIndex(spark, str(tmp_path))
    with pytest.raises(ValueError, match="up to 10"):
        VectorIndex(spark, folder).exact(queries_df, n=11)


def test_failed_build_can_be_retried_and_empty_index_returns_no_matches(
    spark, tmp_path, monkeypatch
):
    empty_df = vectors(spark, "item", ITEMS[:0])
    queries_df = vectors(spark, "probe", ITEMS[:2])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(shelving, "tune", None)
        VectorIndex.build(empty_df, Ranking("item"), str(tmp_path), queries_df)
    index = VectorIndex.build(empty_df, Ranking("item"), str(tmp_path), queries_df)
    assert (
        index.exact(queries_df).collect()
        == index.approximate(queries_df).collect()
        == []
    )


def test_queries_that_scan_all_partitions_are_not_checkpointed_per_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(neighbours, "_PARCEL_ROWS", 200, raising=False)
    points, _ = unit_rows(np.random.default_rng(0).normal(size=(1_500, 100)))
    queries_df = vectors(spark, "probe", points[:500])
    index = VectorIndex.build(
        vectors(spark, "item", points), Ranking("item", 3), str(tmp_path), shelf_rows=30
    )
    checkpoint_sizes = []

    def spy_checkpoint(df, *args, checkpoint=type(queries_df).checkpoint):
        checkpoint_sizes.append(
            measure_size(checkpointed_df := checkpoint(df, *args)).bytes
        )
        return checkpointed_df

    monkeypatch.setattr(type(queries_df), "checkpoint", spy_checkpoint)
    assert_same_rows(
        collect_matches(index.exact(queries_df)),
        brute_force_top_n(points[:500], points, 3),
    )
    assert sum(checkpoint_sizes) < 4 * points.nbytes


def test_bulk_search_does_not_emit_a_row_per_candidate(spark, folder, monkeypatch):
    row_counts = []
    score_in_tiles = matching.score_in_tiles

    def spy_score_in_tiles(*args):
        row_counts.append((scored_df := score_in_tiles(*args).checkpoint()).count())
        return scored_df

    monkeypatch.setattr(matching, "score_in_tiles", spy_score_in_tiles)
    queries = generate_clustered_vectors(6_000, 7)
    index = VectorIndex(spark, folder)
    matches = (
        index.approximate(vectors(spark, "probe", queries), n=1)
        .orderBy("probe")
        .toArrow()
    )
    assert (
        np.mean(matches["score"].to_numpy() >= (queries @ ITEMS.T).max(axis=1) - 1e-6)
        >= 0.9
    )
    assert sum(row_counts) <= len(queries) * index.settings["visits"]


def test_top_n_buffer_filters_candidates_before_sorting(monkeypatch):
    sort_widths, lexsort = [], np.lexsort
    monkeypatch.setattr(
        np,
        "lexsort",
        lambda keys: sort_widths.append(keys[0].shape[1]) or lexsort(keys),
    )
    scores = np.random.default_rng(0).normal(size=(4, 900))
    top_n = TopNBuffer(np.full(4, -np.inf), 5, np.arange(900))
    top_n.offer(np.arange(4), np.arange(900), scores)
    assert (
        top_n.pairs()[1].reshape(4, 5) == np.argsort(-scores)[:, :5]
    ).all() and sort_widths == [10]
