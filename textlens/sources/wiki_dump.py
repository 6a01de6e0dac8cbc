"""Read MediaWiki XML export files as one record per page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    posexplode,
    replace,
    split,
    substr,
    substring_index,
    url_decode,
    url_encode,
    when,
)

PAGE_START = "<page>"
PAGE_END = "</page>"

# A multi-part dump file is stored as a partition directory named ``parts_of=<encoded file name>.d``.
# The suffix keeps an empty name from being read back as null.
_PARTS_OF = "parts_of"
_PARTS_SUFFIX = ".d"


def read_page_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Return one ``dump_file, page_xml`` row per ``<page>...</page>`` block in the files at ``path``.

    The start tag is the record separator, so even a single large file is read in parallel.
    Headers, footers and unclosed pages are skipped without affecting later pages. A file may
    end inside a page, but must not begin inside one.
    """
    records = spark.read.text(path, lineSep=PAGE_START)
    if _PARTS_OF in records.columns:
        # Use an explicit schema, since partition type inference would parse names such as ``001`` as numbers.
        records = spark.read.schema(f"value string, {_PARTS_OF} string").text(
            path, lineSep=PAGE_START
        )
        encoded_name = left(_PARTS_OF, length(_PARTS_OF) - len(_PARTS_SUFFIX))
    else:
        encoded_name = replace("_metadata.file_name", lit("+"), lit("%2B"))
    return _extract_page_blocks(
        records.select(url_decode(encoded_name).alias("dump_file"), "value")
    )


def page_blocks(chunks: DataFrame) -> DataFrame:
    """Extract page blocks from a table of ``dump_file, chunk_xml`` chunks; see :func:`read_page_blocks`."""
    records = chunks.select(
        "dump_file",
        posexplode(split("chunk_xml", PAGE_START)).alias("position", "value"),
    )
    return _extract_page_blocks(records.filter(col("position") > 0))


def _extract_page_blocks(records: DataFrame) -> DataFrame:
    """Build a page block from each ``value`` (the text between start tags), up to its first end tag."""
    block = concat(
        lit(PAGE_START), substring_index("value", PAGE_END, 1), lit(PAGE_END)
    )
    return records.filter(col("value").contains(PAGE_END)).select(
        "dump_file", block.alias("page_xml")
    )


def write_dump_files(chunks: DataFrame, path: str) -> None:
    """Write ``chunk_id, dump_file, chunk_xml`` chunks, split at page boundaries, as XML files in a new directory.

    Each dump file is written as consecutive parts, so a large file does not bottleneck on a single
    task. End tags before a chunk's first page are removed, since they would close a page that
    the previous chunk left open.
    """
    xml = col("chunk_xml")
    prefix = substring_index(xml, PAGE_START, 1)
    cleaned_xml = concat(
        replace(prefix, lit(PAGE_END), lit("\n")), substr(xml, length(prefix) + 1)
    )
    cleaned_chunks = chunks.filter(xml.isNotNull()).select(
        concat(url_encode("dump_file"), lit(_PARTS_SUFFIX)).alias(_PARTS_OF),
        "chunk_id",
        when(prefix.contains(PAGE_END), cleaned_xml).otherwise(xml).alias("value"),
    )
    sorted_chunks = cleaned_chunks.repartitionByRange(
        _PARTS_OF, "chunk_id"
    ).sortWithinPartitions(_PARTS_OF, "chunk_id")
    sorted_chunks.drop("chunk_id").write.partitionBy(_PARTS_OF).text(path)
