"""Convert wiki markup to plain text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, trim

from textlens.functions.brackets import resolve_brackets

# An unclosed opener is captured with the rest of the text and restored by the replacement. This preserves it and
# avoids repeating the failed scan for every later opener. A literal prefix lets the regex engine skip ahead.
COMMENT_PATTERN = r"(?s)<!--(?:.*?-->|(?<=(<!--))(.*))"
REF_ELEMENT_PATTERN = r"(?s)<ref(?=>|\s[^<>]*+>)(?:.*?</ref\s*+>|(?<=(<ref))(.*))"
EMPTY_REF_PATTERN = r"<ref(?:\s[^<>]*)?/>"

EXTERNAL_LINK_PATTERN = r"\[https?://[^\s\[\]]*+\s*+([^\[\]]*+)\]"
TAG_PATTERN = r"</?[A-Za-z][^<>]*+>"
EMPHASIS_PATTERN = r"''++"
HEADING_PATTERN = r"==++"
EXTRA_WHITESPACE_PATTERN = r"\s\s++|[\t-\r]"

# HTML entities to decode. The ampersand comes last to avoid double decoding.
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&nbsp;": " ", "&amp;": "&"}


def to_plain_text(wikitext: Column) -> Column:
    """Return the readable text of a page as a single line.

    Comments, footnotes, templates, tables, media and category links are removed at any nesting
    depth. Other links are replaced with their labels. Unmatched brackets are left unchanged.
    """
    text = regexp_replace(wikitext, COMMENT_PATTERN, "$1$2")
    text = regexp_replace(text, EMPTY_REF_PATTERN, "")
    text = regexp_replace(text, REF_ELEMENT_PATTERN, "$1$2")
    text = regexp_replace(resolve_brackets(text), EXTERNAL_LINK_PATTERN, "$1")
    for pattern in (TAG_PATTERN, EMPHASIS_PATTERN, HEADING_PATTERN):
        text = regexp_replace(text, pattern, "")
    for entity, character in ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return trim(regexp_replace(text, EXTRA_WHITESPACE_PATTERN, " "))
