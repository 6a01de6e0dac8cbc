"""Parse raw wiki page XML into plain-text articles."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    btrim,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    from_xml,
    instr,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    when,
)

from textlens.functions.binding import let
from textlens.functions.text import WHITESPACE
from textlens.functions.wikitext import to_plain_text
from textlens.operators.joins import lookup_join
from textlens.operators.ranking import top_n
from textlens.pieces import small_batches
from textlens.runtime import checkpoint, materialize

ARTICLE = "article"
CORRUPT = "corrupt"
REDIRECT = "redirect"

# Estimated size of a lookup row: a page id and the id of the block selected for that page.
_LATEST_REVISION_ROW_BYTES = 24
_MAX_NAMED_FILES = 1_000

# Numbers are read as strings and validated here, because the XML reader accepts formats such as "1,000".
_PAGE_SCHEMA = (
    "title string, ns string, id string, redirect string, "
    "revision struct<id: string, text: string>, _corrupt_record string"
)

# The XML reader is case-insensitive, so a tag that differs from a schema field only in case has its name
# doubled to prevent it from matching that field. Comments and CDATA sections are skipped.
_FIELD_NAMES = "title|ns|id|redirect|revision|text"
_LOOKALIKE_TAG_PATTERN = (
    r"(?s)<(?:!\[CDATA\[.*?(?:]]>|\z)|!--.*?(?:-->|\z)"
    rf"|/?(?!{_FIELD_NAMES})((?iu){_FIELD_NAMES}|_corrupt_record)(?=[\s/>]))"
)


class ParsedDump(NamedTuple):
    """The :func:`build_page_states` output for each page's latest revision, and the unmodified corrupt blocks."""

    pages: DataFrame
    quarantine: DataFrame


def parse_pages(blocks: DataFrame) -> DataFrame:
    """Parse ``page_xml`` and add ``page_id, revision_id, title, ns, has_redirect, wikitext, corrupt``.

    A block is corrupt if it is null or malformed, lacks an integer page or revision id, or has a
    non-integer namespace. All six parsed fields are null for corrupt blocks.
    """
    xml = col("page_xml")
    # The XML reader stops at the page's closing tag and would ignore any trailing content.
    has_trailing_content = substr(xml, instr(xml, "</page>")).rlike(
        r"\A</page>(?:\s|<!--(?s:.*?)-->)*+\S"
    )

    def extract_fields(page: Column) -> Column:
        page_id = _parse_integer(page["id"], "bigint")
        revision_id = _parse_integer(page["revision"]["id"], "bigint")
        ns = when(page["ns"] != "", _parse_integer(page["ns"], "int")).otherwise(0)
        well_formed = page["_corrupt_record"].isNull() & ~has_trailing_content
        fields = struct(
            page_id.alias("page_id"),
            revision_id.alias("revision_id"),
            coalesce(page["title"], lit("")).alias("title"),
            ns.alias("ns"),
            page["redirect"].isNotNull().alias("has_redirect"),
            coalesce(page["revision"]["text"], lit("")).alias("wikitext"),
        )
        return when(
            well_formed
            & page_id.isNotNull()
            & revision_id.isNotNull()
            & ns.isNotNull(),
            fields,
        )

    page = _parse_xml(xml, _PAGE_SCHEMA)
    # The explode blocks predicate pushdown, which would otherwise repeat the parse for each downstream filter.
    parsed = blocks.withColumn("_page", explode(array(let(page, extract_fields))))
    return parsed.select(
        *blocks.columns, "_page.*", col("_page").isNull().alias("corrupt")
    )


def parse_valid_pages(blocks: DataFrame) -> DataFrame:
    """Parse page blocks and drop the corrupt ones."""
    return parse_pages(blocks).filter(~col("corrupt"))


def verdict() -> Column:
    """Classify a parsed page as ``'article'``, or return the first matching exclusion reason."""
    wikitext = col("wikitext")
    return (
        when(col("corrupt"), CORRUPT)
        .when(wikitext == "", "empty")
        .when(col("ns") != 0, "not_article")
        .when(col("has_redirect") | wikitext.rlike(r"\A(?i)#redirect"), REDIRECT)
        .when(
            wikitext.rlike(r"\{\{(?i)disambig")
            | col("title").contains("(disambiguation)"),
            "disambiguation",
        )
        .otherwise(ARTICLE)
    )


def get_latest_revisions(pages: DataFrame) -> DataFrame:
    """Return the row with the highest ``revision_id`` per ``page_id``, breaking ties by greatest ``page_xml``.

    This shuffles entire pages, which is fine for a batch of edits. For a full dump, use :func:`parse_dump`.
    """
    return top_n(pages, ["page_id"], [desc("revision_id"), desc("page_xml")], 1).drop(
        "rank"
    )


def article_text() -> Column:
    """Return a parsed page's plain ``text``, or null if its ``verdict`` is not ``'article'``."""
    return to_plain_text(when(col("verdict") == ARTICLE, col("wikitext"))).alias("text")


def redirect_target() -> Column:
    """Return a parsed page's redirect ``target`` title, or null if its ``verdict`` is not ``'redirect'``.

    Uses the ``title`` attribute of the ``<redirect>`` element, falling back to the link after ``#REDIRECT``.
    Section anchors and labels are stripped, and an empty title becomes null.
    """
    attribute_target = _parse_xml(col("page_xml"), "redirect struct<_title: string>")[
        "redirect"
    ]["_title"]
    link_target = regexp_extract("wikitext", r"\A(?i)#redirect\s*+\[\[(?s)(.*?)]]", 1)
    title = btrim(
        regexp_extract(coalesce(attribute_target, link_target), r"\A[^#|]*+", 0),
        lit(WHITESPACE),
    )
    return when(
        col("verdict") == REDIRECT, let(title, lambda value: when(value != "", value))
    ).alias("target")


def build_page_states(
    pages: DataFrame, *columns: str, content: Callable[[], Column] = article_text
) -> DataFrame:
    """Return ``page_id, revision_id, title, verdict``, the ``content``, ``page_xml, xml_hash`` and ``columns``."""
    xml_hash = md5("page_xml").alias("xml_hash")
    classified = pages.withColumn("verdict", verdict())
    return classified.select(
        "page_id",
        "revision_id",
        "title",
        "verdict",
        content(),
        "page_xml",
        xml_hash,
        *columns,
    )


def parse_dump(
    blocks: DataFrame,
    *,
    keep_xml: bool = False,
    content: Callable[[], Column] = article_text,
) -> ParsedDump:
    """Parse each ``dump_file, page_xml`` block once and deduplicate by the rules of :func:`get_latest_revisions`.

    Deduplication shuffles only ids and hashes, then filters out the few superseded blocks in place. XML is
    re-read only for revisions with conflicting content, from the files that contain them.

    :param keep_xml: also keep the ``page_xml`` of valid pages; otherwise it is null.
    :param content: builds the content column from each page's markup.
    """
    source_columns = blocks.drop("page_xml").columns
    is_corrupt = col("verdict") == CORRUPT
    derived_columns = {
        "page_xml": when(is_corrupt | keep_xml, col("page_xml")),
        "_block": monotonically_increasing_id(),
    }
    with small_batches(blocks.sparkSession):
        states = materialize(
            build_page_states(
                parse_pages(blocks), *source_columns, content=content
            ).withColumns(derived_columns)
        )
    valid_pages = states.filter(~is_corrupt)

    duplicates = checkpoint(_find_duplicate_pages(valid_pages))
    duplicate_count, tie_count = duplicates.agg(count("*"), count_if("is_tied")).first()
    latest_blocks = duplicates.filter(~col("is_tied")).select("page_id", "_winner")
    if tie_count:
        conflicts = valid_pages.join(
            duplicates.filter("is_tied"), ["page_id", "revision_id"], "semi"
        )
        resolved = get_latest_revisions(
            conflicts if keep_xml else _with_xml(conflicts, blocks)
        )
        latest_blocks = checkpoint(
            latest_blocks.union(resolved.select("page_id", "_block"))
        )
    joined = lookup_join(
        valid_pages,
        latest_blocks,
        "page_id",
        "left",
        max_bytes=duplicate_count * _LATEST_REVISION_ROW_BYTES,
    )
    pages = joined.filter(coalesce("_winner", "_block") == col("_block")).drop(
        *source_columns, "_block", "_winner"
    )
    return ParsedDump(pages, states.filter(is_corrupt).select(blocks.columns))


def _find_duplicate_pages(states: DataFrame) -> DataFrame:
    """Find pages that appear in multiple blocks.

    Returns each page's latest ``revision_id``, one block id for that revision, and whether its blocks conflict.
    """
    latest = F.max(struct("revision_id", "xml_hash", "_block"))
    min_hash = F.min(struct(bitwise_not("revision_id"), "xml_hash"))["xml_hash"]
    by_page = states.groupBy("page_id").agg(
        count("*").alias("blocks"),
        latest["revision_id"].alias("revision_id"),
        latest["_block"].alias("_winner"),
        (latest["xml_hash"] != min_hash).alias("is_tied"),
    )
    return by_page.filter(col("blocks") > 1).drop("blocks")


def _with_xml(rivals: DataFrame, blocks: DataFrame) -> DataFrame:
    """Fetch ``page_xml`` for each variant of the conflicting revisions, skipping unrelated files where possible."""
    variants = rivals.groupBy("page_id", "revision_id", "xml_hash").agg(
        F.min("_block").alias("_block"), F.min("dump_file").alias("source")
    )
    variants = checkpoint(variants)
    files = (
        variants.select("source")
        .distinct()
        .limit(_MAX_NAMED_FILES + 1)
        .toArrow()["source"]
        .to_pylist()
    )
    source_blocks = (
        blocks.filter(col("dump_file").isin(files))
        if len(files) <= _MAX_NAMED_FILES
        else blocks
    )
    return lookup_join(
        source_blocks.select("page_xml", md5("page_xml").alias("xml_hash")),
        variants,
        "xml_hash",
    )


def select_articles(states: DataFrame) -> DataFrame:
    """Filter page states to articles and return ``doc_id, revision_id, title, text``."""
    doc_id = col("page_id").alias("doc_id")
    return states.filter(col("verdict") == ARTICLE).select(
        doc_id, "revision_id", "title", "text"
    )


def articles(blocks: DataFrame) -> DataFrame:
    """Return a dump's plain-text articles. A page is included only if its latest revision is an article."""
    return select_articles(parse_dump(blocks).pages)


def build_ingestion_report(blocks: DataFrame) -> DataFrame:
    """Count blocks, distinct pages and bytes per ``dump_file`` and ``verdict``, with the share of the file's blocks."""
    counts = (
        parse_pages(blocks)
        .groupBy("dump_file", verdict().alias("verdict"))
        .agg(
            count("*").alias("blocks"),
            count_distinct("page_id").alias("pages"),
            F.sum(octet_length("page_xml")).alias("xml_bytes"),
        )
    )
    return counts.withColumn(
        "share", col("blocks") / F.sum("blocks").over(Window.partitionBy("dump_file"))
    )


def _parse_xml(xml: Column, schema: str) -> Column:
    return from_xml(regexp_replace(xml, _LOOKALIKE_TAG_PATTERN, "$0$1"), schema)


def _parse_integer(text: Column, kind: str) -> Column:
    return when(text.rlike(r"\A[-+]?[0-9]+\z"), text.try_cast(kind))
