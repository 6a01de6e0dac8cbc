"""A directory of named Parquet tables with atomic multi-table commits.

Every commit writes its tables to a new subdirectory and then publishes a small JSON manifest that lists
the parts of each table. Readers use the latest manifest, so a job that fails midway leaves the
previous snapshot intact. Data from earlier commits is never overwritten or deleted. A store supports
only one writer at a time.

Commits automatically compact parts of similar size, so the part count stays low as commits accumulate.
Large parts of a keyed table are hash-bucketed by key, so lookups read only the relevant buckets.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from textlens.runtime import broadcast_if_small
from textlens.sources import filesystem

# Optional tombstone column for keyed tables: a true value marks the row's key as deleted.
DELETED_COLUMN = "_deleted"

PARTS_PER_MERGE = 6
BUCKET_BYTES = 64 << 20

_MAX_BUCKETS = 1 << 16
_MANIFESTS_FOLDER = "_manifests"
_VERSION_COLUMN = "_version"

# A table entry has ``schema``, ``key``, ``combine`` and ``parts``; a part has ``path``, ``bytes`` and ``buckets``.
_Entry = _Part = dict[str, Any]


class Store:
    """A snapshot of the tables under ``path`` at open time, plus any commits made through this instance."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._manifest = {"version": 0, "tables": {}, "properties": {}}
        if manifest_names := filesystem.list_names(
            spark, f"{self.path}/{_MANIFESTS_FOLDER}"
        ):
            self._manifest = json.loads(
                filesystem.read_text(
                    spark, f"{self.path}/{_MANIFESTS_FOLDER}/{manifest_names[-1]}"
                )
            )

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    @property
    def properties(self) -> dict[str, Any]:
        """Small metadata values committed with the tables."""
        return self._manifest["properties"]

    def read(self, table: str) -> DataFrame:
        """Return the current rows of a table. Merging on read shuffles only the rows of upserted keys."""
        entry = self._entry(table)
        key, parts = entry["key"], entry["parts"]
        if not key or len(parts) == 1:
            return _drop_tombstones(self._scan(entry, parts))
        base = self._scan(entry, parts[:1])
        changes = self._scan(entry, parts[1:])
        changed_keys = broadcast_if_small(changes.select(*key))
        if entry["combine"]:
            changes = changes.unionByName(base.join(changed_keys, key, "semi"))
        return _drop_tombstones(
            _merge_by_key(changes, entry).unionByName(
                base.join(changed_keys, key, "left_anti")
            )
        )

    def lookup(self, table: str, keys: DataFrame) -> DataFrame:
        """Return the current rows of a keyed table whose key occurs in ``keys``."""
        entry = self._entry(table)
        key = entry["key"]
        schema = StructType.fromJson(entry["schema"])
        lookup_keys = keys.select(
            *(col(name).cast(schema[name].dataType) for name in key)
        )
        max_buckets = max(part["buckets"] for part in entry["parts"])
        buckets = (
            [
                row[0]
                for row in lookup_keys.select(_bucket(key, max_buckets))
                .distinct()
                .collect()
            ]
            if max_buckets > 1
            else []
        )
        parts = [
            pruned
            for part in entry["parts"]
            if (pruned := self._narrowed(part, buckets))
        ]
        return _drop_tombstones(
            _merge_by_key(
                self._scan(entry, parts).join(
                    broadcast_if_small(lookup_keys), key, "semi"
                ),
                entry,
            )
        )

    @contextmanager
    def commit(self, **properties: Any) -> Iterator[Commit]:
        """Stage writes and publish them atomically on exit. If the block raises, the writes are discarded."""
        version = self.version + 1
        with filesystem.draft_folder(
            self.spark, self.path, f"v{version:08d}"
        ) as folder:
            commit = Commit(
                self,
                version,
                folder,
                dict(self._manifest["tables"]),
                self.properties | properties,
            )
            yield commit
        manifest = {
            "version": version,
            "tables": commit.tables,
            "properties": commit.properties,
        }
        filesystem.publish_text(
            self.spark,
            f"{self.path}/{_MANIFESTS_FOLDER}",
            f"{version:012d}.json",
            json.dumps(manifest),
        )
        self._manifest = manifest

    def compact(self) -> None:
        """Compact each multi-part table into a single part to speed up later reads."""
        with self.commit() as commit:
            for table, entry in self._manifest["tables"].items():
                if len(entry["parts"]) > 1:
                    commit.merge_parts(table, first=0)

    def unused_folders(self) -> list[str]:
        """List the directories the current snapshot does not reference, for cleanup by a retention policy."""
        referenced_paths = {
            part["path"]
            for entry in self._manifest["tables"].values()
            for part in entry["parts"]
        }
        candidates = []
        for name in filesystem.list_names(self.spark, self.path):
            if any(path.startswith(f"{name}/") for path in referenced_paths):
                candidates += (
                    f"{name}/{part}"
                    for part in filesystem.list_names(self.spark, f"{self.path}/{name}")
                )
            elif name[0] == "v" and name[1:9].isdigit():
                candidates.append(name)
        return [
            f"{self.path}/{path}" for path in candidates if path not in referenced_paths
        ]

    def _entry(self, table: str) -> _Entry:
        if table not in self:
            raise FileNotFoundError(f"{self.path} holds no committed table '{table}'")
        return self._manifest["tables"][table]

    def _narrowed(self, part: _Part, buckets: Sequence[int]) -> _Part | None:
        """Prune a part using bucket IDs from the part with the most buckets. Counts are powers of two, so buckets nest."""
        if part["buckets"] == 1:
            return part
        bucket_ids = ",".join(
            map(str, {bucket % part["buckets"] for bucket in buckets})
        )
        pattern = f"{part['path']}/_bucket={{{bucket_ids}}}"
        return (
            {"path": pattern}
            if bucket_ids and filesystem.exists(self.spark, f"{self.path}/{pattern}")
            else None
        )

    def _scan(self, entry: _Entry, parts: Sequence[_Part]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(entry["schema"])).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(f"{self.path}/{part['path']}" for part in parts))


class Commit:
    """The staged writes of one commit. Each write returns its rows read back from storage, truncating lineage."""

    def __init__(
        self,
        store: Store,
        version: int,
        folder: str,
        tables: dict[str, _Entry],
        properties: dict[str, Any],
    ):
        self.store = store
        self.tables = tables
        self.properties = properties
        self._version = version
        self._folder = folder

    def replace(self, table: str, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``df``. Pass a ``key`` to support later upserts."""
        self.tables.pop(table, None)
        return self.upsert(table, df, key)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a table without a key."""
        return self.upsert(table, df, key=())

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        combine: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Insert or update rows by ``key``, which must be unique and non-null.

        :param combine: columns to aggregate with their stored values instead of overwriting, by ``sum``, ``min`` or ``max``.
        """
        if key:
            df = df.withColumn(_VERSION_COLUMN, lit(self._version))
        entry = {
            "schema": df.schema.jsonValue(),
            "key": list(key),
            "combine": dict(combine or {}),
        }
        parts = [
            *self.tables.get(table, {}).get("parts", []),
            self._write(table, df, key, buckets=1),
        ]
        self.tables[table] = entry | {"parts": parts}

        sizes = [part["bytes"] for part in parts]
        merge_starts = (
            i
            for i in range(len(parts) - PARTS_PER_MERGE + 1)
            if 2 * sizes[i] <= sum(sizes[i + 1 :])
        )
        first = next(merge_starts, len(parts) - 1)
        if first < len(parts) - 1 or (key and sizes[-1] >= BUCKET_BYTES):
            self.merge_parts(table, first)
        return _drop_tombstones(self.store._scan(entry, parts[-1:]))

    def merge_parts(self, table: str, first: int) -> None:
        """Compact a table's parts from index ``first`` onward into a single part."""
        entry = self.tables[table]
        key, parts = entry["key"], entry["parts"]
        df = self.store._scan(entry, parts[first:])
        buckets = 1
        if key:
            total_bytes = sum(part["bytes"] for part in parts[first:])
            df = _merge_by_key(df, entry)
            buckets = min(1 << (total_bytes // BUCKET_BYTES).bit_length(), _MAX_BUCKETS)
        self.tables[table] = entry | {
            "parts": [*parts[:first], self._write(f"{table}.merged", df, key, buckets)]
        }

    def _write(
        self, name: str, df: DataFrame, key: Sequence[str], buckets: int
    ) -> _Part:
        path = f"{self._folder}/{name}"
        output_path = f"{self.store.path}/{path}"
        if buckets > 1:
            bucketed = df.withColumn("_bucket", _bucket(key, buckets)).repartition(
                "_bucket"
            )
            bucketed.write.partitionBy("_bucket").parquet(output_path)
        else:
            df.write.parquet(output_path)
        return {
            "path": path,
            "bytes": filesystem.size(self.store.spark, output_path),
            "buckets": buckets,
        }


def _bucket(key: Sequence[str], buckets: int) -> Column:
    return pmod(xxhash64(*key), lit(buckets))


def _merge_by_key(df: DataFrame, entry: _Entry) -> DataFrame:
    """Return the latest row per key, aggregating the ``combine`` columns.

    A key has at most one row per part, so groups stay small.
    """
    key, combine = entry["key"], entry["combine"]
    latest = max_by(struct(*df.drop(*key, *combine).columns), _VERSION_COLUMN).alias(
        "_newest"
    )
    dtypes = dict(df.dtypes)
    agg_exprs = (
        call_function(agg_func, col(name)).cast(dtypes[name]).alias(name)
        for name, agg_func in combine.items()
    )
    return (
        df.groupBy(*key)
        .agg(latest, *agg_exprs)
        .select("*", "_newest.*")
        .select(df.columns)
    )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return (
        df.filter(~col(DELETED_COLUMN)) if DELETED_COLUMN in df.columns else df
    ).drop(_VERSION_COLUMN, DELETED_COLUMN)
