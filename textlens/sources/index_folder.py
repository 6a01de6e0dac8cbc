"""Index storage: write-once Parquet tables, committed by writing a metadata file last."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from textlens.sources import filesystem

_METADATA_FILE = "index.json"


@dataclass
class IndexFolder:
    """An index's tables and small ``settings`` dictionary. An interrupted build commits nothing and can be retried."""

    spark: SparkSession
    tables: str
    settings: dict[str, Any] = field(default_factory=dict)
    schemas: dict[str, Any] = field(default_factory=dict)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return filesystem.exists(spark, f"{path}/{_METADATA_FILE}")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> IndexFolder:
        if not cls.exists(spark, path):
            raise FileNotFoundError(f"{path} holds no finished index")
        metadata = json.loads(filesystem.read_text(spark, f"{path}/{_METADATA_FILE}"))
        return cls(
            spark,
            f"{path}/{metadata['tables']}",
            metadata["settings"],
            metadata["schemas"],
        )

    @classmethod
    @contextmanager
    def create(cls, spark: SparkSession, path: str) -> Iterator[IndexFolder]:
        if cls.exists(spark, path):
            raise FileExistsError(f"{path} already holds an index")
        with filesystem.draft_folder(spark, path, "tables") as name:
            folder = cls(spark, f"{path}/{name}")
            yield folder
            metadata = {
                "tables": name,
                "settings": folder.settings,
                "schemas": folder.schemas,
            }
            filesystem.publish_text(spark, path, _METADATA_FILE, json.dumps(metadata))

    def write(self, table: str, frame: DataFrame, *partition_by: str) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        frame.write.partitionBy(*partition_by).parquet(f"{self.tables}/{table}")
        self.schemas[table] = frame.schema.jsonValue()
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(self.schemas[table])).parquet(
            f"{self.tables}/{table}"
        )


def isin_pushdown(column: str, values: Iterable[int]) -> Column:
    """Build an ``IN`` predicate that supports pushdown. Faster to construct than ``isin`` for thousands of values."""
    in_list = ", ".join(map(str, sorted({int(value) for value in values})))
    return expr(f"{column} IN ({in_list})") if in_list else lit(False)
