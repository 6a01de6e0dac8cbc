"""Top-n ranking and row numbering that stay distributed regardless of group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    rint,
    row_number,
    shiftleft,
    spark_partition_id,
)

from textlens.runtime import broadcast_if_small, checkpoint

TOP_N = 10

# Scores are compared at six decimal places, so that floating-point noise does not affect the ranking.
SCORE_SCALE = 1e6


def round_score(score: Column) -> Column:
    """Round a score to the precision used for ranking. Adding zero turns -0.0 into 0.0."""
    return rint(score * SCORE_SCALE) / SCORE_SCALE + 0.0


def by_score(column: str) -> Column:
    """Return a descending sort expression on the rounded score."""
    return round_score(col(column)).desc()


def top_n(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = TOP_N,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the
    limit in every task before the shuffle, so a skewed group shuffles only ``n`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def number_rows(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add consecutive 0-based row numbers as column ``name``, ordered by a unique ``key``.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the row counts,
    one per partition, are moved to a single partition to compute the offsets.
    """
    partition = spark_partition_id().cast("long")
    # Range partitioning samples its input first, so checkpoint the input to avoid computing it twice.
    sorted_df = checkpoint(df).repartitionByRange(key).sortWithinPartitions(key)
    numbered = checkpoint(
        sorted_df.withColumns(
            {
                "_range": partition,
                name: monotonically_increasing_id() - shiftleft(partition, 33),
            }
        )
    )
    running_total = F.sum("count").over(Window.orderBy("_range"))
    offsets = (
        numbered.groupBy("_range")
        .count()
        .select("_range", (running_total - col("count")).alias("_offset"))
    )
    return (
        numbered.join(broadcast_if_small(checkpoint(offsets)), "_range")
        .withColumn(name, col(name) + col("_offset"))
        .drop("_range", "_offset")
    )
