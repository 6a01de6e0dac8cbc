import os

import pytest
from pyspark.sql.functions import col

from tests.frames import create_df
from textlens.sources import store as store_module
from textlens.sources.store import DELETED_COLUMN, Store


def rows(spark, **values):
    return create_df(spark, list(values.items()), "key string, value int").repartition(
        1
    )


def test_multi_table_commit_is_atomic(spark, tmp_path):
    with Store(spark, str(tmp_path)).commit(answer=42) as commit:
        commit.replace("first", rows(spark, a=1))
        assert "first" not in Store(spark, str(tmp_path))
        commit.replace("second", rows(spark))
    store = Store(spark, str(tmp_path))
    assert store.read("first").collect() == [("a", 1)]
    assert store.read("second").columns == ["key", "value"]
    assert store.properties == {"answer": 42}
    with pytest.raises(FileNotFoundError, match="third"):
        store.read("third")


def test_failed_commit_removes_only_its_own_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the store's")
    store = Store(spark, str(tmp_path))
    with store.commit() as commit:
        commit.replace("table", rows(spark, a=1))
    files_before = sorted(os.listdir(tmp_path))
    with pytest.raises(RuntimeError), store.commit(half="done") as commit:
        commit.replace("table", rows(spark, a=2))
        raise RuntimeError
    assert sorted(os.listdir(tmp_path)) == files_before
    assert store.read("table").collect() == [("a", 1)] and store.properties == {}


def test_upserts_overwrite_by_key_and_survive_compaction(spark, tmp_path, either_route):
    store = Store(spark, str(tmp_path / "a folder+name"))
    for values in ({"a": 1, "b": 1}, {"b": 2, "c": 2}, {"b": 3}):
        with store.commit() as commit:
            commit.upsert("current", rows(spark, **values), ["key"])
            commit.append("history", rows(spark, **values))
    assert dict(store.read("current").collect()) == {"a": 1, "b": 3, "c": 2}
    assert dict(store.lookup("current", rows(spark, b=0, z=0)).collect()) == {"b": 3}
    assert store.lookup("current", rows(spark, z=0)).isEmpty()
    assert store.unused_folders() == []

    store.compact()
    with store.commit() as commit:
        commit.upsert("current", rows(spark, a=4), ["key"])
    assert dict(store.read("current").collect()) == {"a": 4, "b": 3, "c": 2}
    assert store.read("history").count() == 5
    assert len(store.unused_folders()) == 3


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    with first_writer.commit() as commit:
        commit.replace("table", rows(spark, a=1))
    with pytest.raises(FileExistsError), second_writer.commit() as commit:
        commit.replace("table", rows(spark, a=2))
    assert Store(spark, str(tmp_path)).read("table").collect() == [("a", 1)]


def test_merging_parts_preserves_sums_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "PARTS_PER_MERGE", 3)
    store = Store(spark, str(tmp_path))
    for values in (
        {"a": 1, "b": 1, "c": 1},
        {"a": 0},
        {"b": 2},
        {"b": 0, "d": 4},
        {"b": 5},
    ):
        with store.commit() as commit:
            commit.upsert("sums", rows(spark, **values), ["key"], {"value": "sum"})
            commit.upsert(
                "present",
                rows(spark, **values).withColumn(DELETED_COLUMN, col("value") == 0),
                ["key"],
            )
    assert store.unused_folders()
    assert dict(store.read("sums").collect()) == {"a": 1, "b": 8, "c": 1, "d": 4}
    assert dict(store.read("present").collect()) == {"b": 5, "c": 1, "d": 4}


def test_lookup_prunes_buckets_by_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "BUCKET_BYTES", 4_000)
    store = Store(spark, str(tmp_path))
    with store.commit() as commit:
        commit.replace(
            "table", rows(spark, **{f"k{n}": n for n in range(5_000)}), ["key"]
        )
    matched_df = store.lookup("table", rows(spark, k7=0, unknown=0))
    assert (
        matched_df.collect() == [("k7", 7)]
        and store.lookup("table", rows(spark)).isEmpty()
    )
    assert (
        len(matched_df.inputFiles()) <= 2 and len(store.read("table").inputFiles()) >= 8
    )
    assert store.read("table").count() == 5_000
