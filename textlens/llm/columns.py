"""Column expressions shared by the operators."""

from __future__ import annotations

import json
import string
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    parse_json,
    regexp_extract_all,
    sequence,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    variant_get,
    when,
)

# Only ASCII whitespace separates words.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to ``bigint``."""
    return col("doc_id").cast("bigint").alias("doc_id")


def words(text: Column) -> Column:
    """Split a text into words, preserving their order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(text: Column) -> Column:
    """Return the first 16 bytes of a text's SHA-256 hash, for use in equality comparisons."""
    # Keep this non-nullable. Otherwise every join on it would hash the texts again just to filter out nulls.
    return coalesce(unhex(substring(sha2(text, 256), 1, 32)), lit(b""))


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def array_literal(values: Sequence[int] | Sequence[str]) -> Column:
    """Build a large array from a single literal, as ``lit`` would create one expression per element."""
    element_type = "string" if isinstance(values[0], str) else "bigint"
    return variant_get(
        parse_json(lit(json.dumps(list(values)))), "$", f"array<{element_type}>"
    )


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns packed by :func:`pack_row` and add ``results``, overwriting columns of the same name."""
    return with_struct_fields(
        df,
        struct(*(value.alias(name) for name, value in results.items())),
        beside="row.*",
    )


def with_struct_fields(
    df: DataFrame, struct_col: Column, beside: str = "*"
) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, overwriting columns of the same name."""
    temp_name = f"result_{uuid.uuid4().hex[:8]}"
    struct_df = df.withColumn(temp_name, struct_col).select(beside, temp_name)
    return struct_df.withColumns(
        {
            name: col(temp_name)[name]
            for name in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)
