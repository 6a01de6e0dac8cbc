"""Tables serialised into a few large rows (bundles), for joins where most rows of one side match most of the other.

A shuffle join writes a row once for every group it joins, so disk usage grows with the product of the input sizes.
Bundles are written once, and each pair of bundles is read in place.
"""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, col

from textlens.runtime import checkpoint

_BUNDLES_PER_TASK = 4


def pack_bundles(df: DataFrame, num_bundles: int) -> DataFrame:
    """Serialise each of about ``num_bundles`` ``_parcel`` groups into a row with its distinct integer ``_labels``."""

    def serialise_bundle(group: pa.Table) -> pa.Table:
        content = group.drop_columns("_parcel").combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, content.schema) as stream:
            stream.write_table(content)
        labels = pa.array(
            [pc.list_flatten(content["_labels"]).unique().to_numpy()],
            pa.list_(pa.int32()),
        )
        return pa.table({"labels": labels, "content": [sink.getvalue().to_pybytes()]})

    min_partitions = math.ceil(
        math.sqrt(2 * df.sparkSession.sparkContext.defaultParallelism)
    )
    num_partitions = max(min_partitions, math.ceil(num_bundles / _BUNDLES_PER_TASK))
    partitioned_df = df.withColumn(
        "_parcel", col("_parcel").cast("int")
    ).repartitionById(num_partitions, "_parcel")
    # Never checkpoint bundles as Parquet: its readers and writers buffer hundreds of these large rows at a time.
    return checkpoint(
        partitioned_df.groupBy("_parcel").applyInArrow(
            serialise_bundle, "labels array<int>, content binary"
        ),
        lasting=True,
    )


def join_bundles(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the ``left`` and ``right`` contents of every pair of bundles that share a label, without a shuffle."""
    left = left.toDF("wanted", "left")
    right = right.toDF("offered", "right").hint("shuffle_replicate_nl")
    return left.join(right, arrays_overlap("wanted", "offered")).select("left", "right")


def unpack(content: pa.BinaryScalar) -> pa.Table:
    """Deserialise a bundle into an Arrow table. Runs on executors."""
    return pa.ipc.open_stream(content.as_buffer()).read_all()
