"""Read Parquet directories as streams and replay stored tables through them."""

from __future__ import annotations

import math
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from textlens.sources import filesystem

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class ParquetFeed:
    """A landing directory of Parquet files with a fixed schema, read ``files_per_batch`` at a time."""

    spark: SparkSession
    path: str
    schema: StructType | str
    files_per_batch: int

    @classmethod
    def replay(
        cls, df: DataFrame, order_col: str, path: str, batches: int = REPLAY_BATCHES
    ) -> ParquetFeed:
        """Write ``df`` to a new directory, simulating arrival in ``order_col`` order, to backfill a stream."""
        spark = df.sparkSession
        num_partitions = df.rdd.getNumPartitions()
        files_per_batch = max(
            2,
            min(num_partitions, spark.sparkContext.defaultParallelism),
            math.ceil(num_partitions / batches),
        )
        # The tiebreaker lets rows with the same timestamp be split across several files.
        with_tiebreaker = df.withColumn("_tie", monotonically_increasing_id())
        with_tiebreaker.repartitionByRange(
            batches * files_per_batch, order_col, "_tie"
        ).drop("_tie").write.parquet(path)
        # The file source reads the oldest files first. If mtimes cannot be set, batches differ but the final result does not.
        file_names = filesystem.list_names(spark, path)
        for mtime_seconds, name in enumerate(
            file_names, start=int(time.time()) - len(file_names)
        ):
            filesystem.set_modification_time(
                spark, f"{path}/{name}", mtime_seconds * 1000
            )
        return cls(spark, path, df.schema, files_per_batch)

    def stream(self) -> DataFrame:
        """Return the feed as a streaming DataFrame."""
        reader = self.spark.readStream.schema(self.schema)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.path
        )

    def batches(self) -> list[DataFrame]:
        """Read the existing files in name order, returning one DataFrame per batch."""
        paths = [
            f"{self.path}/{name}"
            for name in filesystem.list_names(self.spark, self.path)
        ]
        batch_starts = range(0, len(paths), self.files_per_batch)
        reader = self.spark.read.schema(self.schema)
        return [
            reader.parquet(*paths[start : start + self.files_per_batch])
            for start in batch_starts
        ]
