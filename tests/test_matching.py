import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.compare import assert_same_rows
from tests.frames import create_df
from textlens.operators import dense, matching, neighbours
from textlens.operators.matching import Ranking


def vectors(spark, id_col, matrix):
    table = pa.table(
        {id_col: np.arange(len(matrix)), "vector": dense.from_numpy(matrix)}
    )
    return spark.createDataFrame(table).repartition(3).checkpoint()


def generate_clustered_vectors(count, seed, dim=12):
    centroids = np.random.default_rng(0).normal(size=(25, dim))
    rng = np.random.default_rng(seed)
    directions = centroids[rng.integers(25, size=count)] + 0.3 * rng.normal(
        size=(count, dim)
    )
    return directions * rng.lognormal(size=(count, 1))


@pytest.mark.parametrize("higher_id_first", [True, False])
@pytest.mark.parametrize(
    ("probe_count", "few"),
    [(20, 2_000), (20, 5), (200, 5)],
    ids=["few", "some", "many"],
)
def test_all_strategies_match_brute_force(
    spark, monkeypatch, either_route, probe_count, few, higher_id_first
):
    monkeypatch.setattr(matching, "FEW_PROBES", few)
    monkeypatch.setattr(matching, "TILE_ROWS", 40)
    probes = generate_clustered_vectors(probe_count, 1)
    items = generate_clustered_vectors(150, 2)
    probes[::3], probes[1], items[::3] = probes[0], 0, 9 * probes[0]
    ranking = Ranking("item", 10, higher_id_first)
    matches_df = matching.top_matches(
        vectors(spark, "probe", probes), vectors(spark, "item", items), ranking
    )
    tie_breakers = np.arange(150) * (-1 if higher_id_first else 1)
    scores = probes @ items.T
    expected_rows = [
        (p, rank, item, row[item])
        for p, row in enumerate(scores)
        for rank, item in brute_force.top_n(row, tie_breakers)
    ]
    assert_same_rows(
        matches_df.select("probe", "rank", "item", "score").collect(), expected_rows
    )


def test_every_row_is_scored_against_every_probe(spark, either_route):
    probes = generate_clustered_vectors(3, 1)
    rows = generate_clustered_vectors(1_000, 2)
    scored_df = matching.score_rows(
        vectors(spark, "row", rows), vectors(spark, "probe", probes)
    )
    expected_rows = [
        (*index, score) for index, score in np.ndenumerate(rows @ probes.T)
    ]
    assert_same_rows(scored_df.select("row", "probe", "score").collect(), expected_rows)


def test_mean_vectors_by_group(spark):
    df = create_df(
        spark,
        [(1, [1.0, 2.0]), (1, [3.0, 6.0]), (2, [5.0, 0.0])],
        "label int, vector array<double>",
    )
    assert dict(dense.mean_vectors(df, ["label"], "vector").collect()) == {
        1: [2.0, 4.0],
        2: [5.0, 0.0],
    }


def test_multi_batch_task_emits_top_matches_once_per_probe(spark, monkeypatch):
    probes = generate_clustered_vectors(5, 1)
    items = generate_clustered_vectors(300, 2)
    items[::2] = items[0]
    input_dfs = vectors(spark, "probe", probes), vectors(spark, "item", items).coalesce(
        1
    )
    monkeypatch.setattr(Ranking, "best", lambda self, scored, key: scored)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        emitted_rows = (
            matching.top_matches(*input_dfs, Ranking("item"))
            .select("probe", "item")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected_rows = [
        (p, item)
        for p, row in enumerate(probes @ items.T)
        for _, item in brute_force.top_n(row, -np.arange(300))
    ]
    assert_same_rows(emitted_rows, expected_rows)


def test_approximate_search_uses_index_for_unclustered_vectors(spark, caplog):
    caplog.set_level("INFO", neighbours.__name__)
    points = np.random.default_rng(0).normal(size=(20_000, 100))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    probes, items = points[:600], points[600:]
    input_dfs = vectors(spark, "probe", probes), vectors(spark, "item", items)
    matches = (
        neighbours.approximate_matches(*input_dfs, Ranking("item"), recall=0.9)
        .orderBy("probe", "rank")
        .toArrow()
    )
    hits = (
        matches["score"].to_numpy().reshape(600, 10)
        >= np.sort(probes @ items.T)[:, -10, None] - 1e-9
    )
    assert hits.mean() >= 0.87 and caplog.records[-1].args["share"] < 0.7


def test_approximate_search_meets_target_recall(spark, monkeypatch):
    monkeypatch.setattr(matching, "TILE_ROWS", 50)
    probes = generate_clustered_vectors(900, 1)
    items = generate_clustered_vectors(3_000, 2)
    probes[::3], probes[1], items[::3], items[1] = probes[0], 0, items[0], 0
    input_dfs = vectors(spark, "probe", probes), vectors(spark, "item", items)
    matches = (
        neighbours.approximate_matches(*input_dfs, Ranking("item"))
        .orderBy("probe", "rank")
        .toArrow()
    )
    matched_ids = matches["item"].to_numpy().reshape(900, 10)
    assert all(len(set(row)) == 10 for row in matched_ids)
    scores = probes @ items.T
    exact_scores = np.take_along_axis(scores, matched_ids, axis=1)
    np.testing.assert_allclose(
        matches["score"].to_numpy().reshape(900, 10), exact_scores, atol=1e-9
    )
    hits = exact_scores >= np.sort(scores)[:, -10, None] - 1e-9
    assert hits.mean() >= 0.9
    assert hits[::3].all() and (matched_ids[::3] == matched_ids[0]).all()
