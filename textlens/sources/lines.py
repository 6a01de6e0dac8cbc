"""UTF-8 text files with one record per line: reviews, stop lists and dictionaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    when,
)

BYTE_ORDER_MARK = "\ufeff"


def is_single_line(value: Column) -> Column:
    """Return whether a value is non-null and contains no CR or LF."""
    return value.isNotNull() & ~value.contains("\n") & ~value.contains("\r")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` into a ``line`` column, including empty lines."""
    return spark.read.text(path).select(col("value").alias("line"))


def read_words(spark: SparkSession, path: str) -> DataFrame:
    """Read a word list into a ``word`` column, one row per line. Entries are not trimmed."""
    return read_lines(spark, path).toDF("word")


def write_lines(frame: DataFrame, column: str, path: str) -> None:
    """Write a column to a new folder of text files, skipping nulls and values with line breaks."""
    line = col(column)
    # Readers strip a byte order mark (BOM) at the start of a file, so prepend another if the first line starts with one.
    is_first_line = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("long"), 33
    )
    escaped_line = when(
        is_first_line & line.startswith(BYTE_ORDER_MARK),
        concat(lit(BYTE_ORDER_MARK), line),
    )
    frame.filter(is_single_line(line)).select(
        escaped_line.otherwise(line)
    ).write.option("maxRecordsPerFile", 0).text(path)
