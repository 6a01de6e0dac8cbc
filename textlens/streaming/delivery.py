"""Exactly-once delivery through input deduplication and idempotent micro-batch commits."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from textlens.runtime import cached, is_local, short_lived
from textlens.sources.store import Commit, Store

_AQE_SETTING = "spark.sql.adaptive.enabled"

# State grows with the number of distinct keys, so keep it on disk in RocksDB unless the session overrides this.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Coalesce small batches to avoid writing a tiny file for every state partition.
_MIN_ROWS_PER_TASK = 500


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per ``key``, in the micro-batch where it first appears. Only keys are stored in state.

    Rows are deduplicated locally before the shuffle, so a hot key does not send all its rows to one task.
    Duplicates can arrive arbitrarily late, so there is no watermark.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))

    return stream.mapInArrow(deduplicate_arrow_batches, stream.schema).dropDuplicates(
        [key]
    )


def commit_batches(
    stream: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, Commit], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that writes each micro-batch to ``store`` as one commit.

    Each commit records its batch ID, so a batch replayed after a restart is not written twice.
    The streaming checkpoint is kept in the store, so a restarted query resumes where it stopped.
    DataFrame checkpoints created by ``write_batch`` are removed after each batch.

    :param every: a trigger interval such as ``"1 minute"``. If omitted, the query processes all
        available input and then stops.
    """
    spark = stream.sparkSession
    # Spark disables AQE for stateful streams, but joins within a batch should still use it.
    aqe_settings = {_AQE_SETTING: spark.conf.get(_AQE_SETTING)}

    def commit_batch_if_new(batch: DataFrame, batch_id: int) -> None:
        with cached(batch), short_lived(spark):
            # State is saved only when a batch is evaluated, so evaluate already committed batches too.
            num_partitions = 1 + batch.count() // _MIN_ROWS_PER_TASK
            if batch_id > store.properties.get("batch_id", -1):
                with _override_settings(batch.sparkSession, aqe_settings), store.commit(
                    batch_id=batch_id
                ) as commit:
                    write_batch(batch.coalesce(num_partitions), commit)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{store.path}/_stream"
    )
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _override_settings(spark, _get_state_defaults(spark)):
        return triggered_writer.foreachBatch(commit_batch_if_new).start()


def _get_state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for state settings not set in the session. A query's settings are fixed when it starts."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def _override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
