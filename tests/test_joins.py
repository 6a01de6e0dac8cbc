import pytest
from pyspark.sql.functions import col, create_map, lit, spark_partition_id, when

from tests.compare import assert_same_rows
from textlens.operators import joins, search
from textlens.operators.joins import lookup_join, salted_join

NUM_TASKS = 32


@pytest.fixture
def unaided(spark, nothing_is_broadcast):
    """Use many shuffle partitions and disable AQE so that Spark cannot split skewed partitions itself."""
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": NUM_TASKS,
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def create_skewed_df(spark, num_rows, value_col, hot_key, hot_interval):
    """Create a DataFrame where one in every ``hot_interval`` rows has ``hot_key`` and the rest have unique keys."""
    key = when(col("id") % hot_interval == 0, lit(hot_key)).otherwise(col("id"))
    return spark.range(num_rows, numPartitions=4).select(
        key.alias("key"), col("id").alias(value_col)
    )


def max_partition_fraction(df):
    sizes = [
        size
        for _, size in df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "right", "full", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, how):
    left = create_skewed_df(spark, 4_000, "one", 0, 2).union(
        create_skewed_df(spark, 3_000, "one", None, 2)
    )
    right = create_skewed_df(spark, 900, "other", 0, 200).union(
        create_skewed_df(spark, 4, "other", None, 2)
    )
    # Cover mismatched join key types (int vs. bigint) and a caller's temporary map column, which Spark cannot hash.
    left = left.withColumns(
        {"key": col("key").cast("int"), "_key": create_map("one", "one")}
    )
    salted = salted_join(left, right, "key", how)
    plain = left.join(right, "key", how)
    assert salted.columns == plain.columns
    assert_same_rows(salted.collect(), plain.collect())


@pytest.mark.parametrize(("hot", "how"), [(0, "inner"), (0, "semi"), (None, "left")])
def test_hot_key_is_spread_across_partitions(spark, unaided, hot, how):
    left = create_skewed_df(spark, 200_000, "one", hot, 2)
    right = create_skewed_df(spark, 200_000, "other", 0, 200_000)
    assert max_partition_fraction(left.join(right, "key", how)) > 0.5
    assert max_partition_fraction(lookup_join(left, right, "key", how)) < 0.1


@pytest.mark.parametrize("how", ["left", "full"])
def test_outer_join_handles_right_side_skew(spark, unaided, how):
    left = create_skewed_df(spark, 40_000, "one", 0, 40_000)
    right = create_skewed_df(spark, 100_000, "other", 0, 2)
    salted = lookup_join(left, right, "key", how)
    plain = left.join(right, "key", how)
    assert max_partition_fraction(plain) > 0.4 and max_partition_fraction(salted) < 0.1
    assert salted.count() == plain.count() and salted.exceptAll(plain).isEmpty()


def test_key_hash_collisions_emit_unmatched_rows_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "_key_hash", lambda *_: col("key") % 2)
    left = create_skewed_df(spark, 900, "one", 0, 3)
    right = create_skewed_df(spark, 1_200, "other", None, 5)
    assert_same_rows(
        salted_join(left, right, "key", "full").collect(),
        left.join(right, "key", "full").collect(),
    )


def test_null_keys_on_both_sides_do_not_mask_hot_key(spark, unaided):
    left = create_skewed_df(spark, 100_000, "one", 0, 2).union(
        create_skewed_df(spark, 50_000, "one", None, 1)
    )
    right = create_skewed_df(spark, 100_000, "other", 0, 100_000).union(
        create_skewed_df(spark, 50_000, "other", None, 1)
    )
    assert max_partition_fraction(salted_join(left, right, "key")) < 0.1


def test_many_to_many_title_is_salted_on_both_sides(spark, unaided):
    documents = create_skewed_df(spark, 50_000, "doc_id", 0, 100).selectExpr(
        "doc_id", "string(key) AS title"
    )
    requests = create_skewed_df(spark, 50_000, "request_id", 0, 100).selectExpr(
        "request_id", "string(key) AS phrase"
    )
    result = search.lookup_documents(documents, requests, "request_id")
    assert (
        max_partition_fraction(result) < 0.1
        and result.count() == result.distinct().count() == 500**2 + 49_500
    )


def test_replicates_only_rows_matching_hot_keys(spark):
    left = create_skewed_df(spark, 100_000, "one", 0, 2)
    right = create_skewed_df(spark, 100_000, "other", 1, 2)
    grids = (
        joins.plan_grids(left, right, col("key"), may_copy_left=True)
        .sort_by("_grid_key")
        .to_pydict()
    )
    assert grids == {
        "_grid_key": [0, 1],
        "_grid_rows": [6, 1],
        "_grid_columns": [1, 11],
    }


def test_unsupported_join_type_raises(spark):
    with pytest.raises(ValueError, match="kind"):
        salted_join(spark.range(1), spark.range(1), "id", "cross")
