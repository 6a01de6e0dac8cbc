"""Resolve nested brackets in wiki markup.

Typical pages are handled by regular expressions in Spark. These support a fixed nesting depth, so pages with
deeper or irregular nesting fall back to a stack-based Python parser, which matches any depth in one pass. In a
run of opening brackets, the last two are the innermost opener. Unmatched brackets are left unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_replace, struct, when

from textlens.functions.binding import let
from textlens.pieces import in_pieces

# In each pattern, group 1 captures a run of opening delimiters.
_TEMPLATE_DELIMITERS = re.compile(r"(\{\{+)|\}\}")
_TABLE_DELIMITERS = re.compile(r"(\{\|)|\|\}")
_LINK_DELIMITERS = re.compile(r"(\[\[+)|\]\]|\|")

_HIDDEN_LINK_PREFIX = re.compile("(?ai)(?:file|image|category):")
_MAX_PREFIX_LENGTH = len("category:")

_MAX_SHALLOW_DEPTH = 10

Span = tuple[int, int]


def _balanced_pattern(
    opener: str, text_pattern: str, closer: str, depth: int = _MAX_SHALLOW_DEPTH
) -> str:
    """Build a regex for a bracket pair and its contents. It never backtracks, so it matches in linear time."""
    inner = (
        f"|{_balanced_pattern(opener, text_pattern, closer, depth - 1)}"
        if depth > 1
        else ""
    )
    return f"{opener}(?:{text_pattern}{inner})*+{closer}"


_LINK_TEXT_PATTERN = r"[^\[\]]++|\[(?!\[)|\](?!\])"
_HIDDEN_LINK_PATTERN = (
    "(?i:file|image|category):(?:"
    + _LINK_TEXT_PATTERN
    + "|"
    + _balanced_pattern(r"\[\[", _LINK_TEXT_PATTERN, r"\]\]")
    + ")*+"
)
_LINK_PART_PATTERN = r"(?:[^\[\]|]++|\[(?!\[)|\](?!\]))*+"

# One (opener, closer, pair pattern, replacement) rule per bracket type.
_SHALLOW_RULES = (
    ("{{", "}}", _balanced_pattern(r"\{\{", r"[^{}]++|\{(?!\{)|\}(?!\})", r"\}\}"), ""),
    ("{|", "|}", _balanced_pattern(r"\{\|", r"[^{|]++|\{(?!\|)|\|(?!\})", r"\|\}"), ""),
    (
        "[[",
        "]]",
        rf"\[\[(?:{_HIDDEN_LINK_PATTERN}|(?:{_LINK_PART_PATTERN}\|)*+({_LINK_PART_PATTERN}))\]\]",
        "$1",
    ),
)


def resolve_brackets(markup: Column) -> Column:
    """Remove templates, then tables, then media and category links. Replace other links with their labels."""

    @arrow_udf("string")
    def resolve_pending(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in in_pieces(batches):
            is_pending = pages.field("is_pending")
            texts = pages.field("text")
            resolved = pa.array(
                map(_resolve_with_stack, texts.filter(is_pending).to_pylist()),
                pa.string(),
            )
            yield pc.replace_with_mask(texts, is_pending, resolved)

    return resolve_pending(resolve_shallow_brackets(markup))


def resolve_shallow_brackets(markup: Column) -> Column:
    """Resolve brackets with regular expressions and return a struct of ``is_pending`` and ``text``.

    If ``is_pending`` is true, the page needs the stack-based parser and ``text`` is the original markup.
    """

    def init_state(original: Column) -> Column:
        return struct(
            lit(False).alias("is_pending"),
            original.alias("text"),
            original.alias("original"),
        )

    def apply_rule(page: Column, rule: tuple[str, str, str, str]) -> Column:
        opener, closer, pattern, replacement = rule

        def flag_pending(state: Column) -> Column:
            text, replaced = state["text"], state["rest"]
            needs_fallback = text.contains(opener[0] + opener) | (
                replaced.contains(opener) & replaced.contains(closer)
            )
            is_pending = state["is_pending"] | coalesce(needs_fallback, lit(False))
            return struct(
                is_pending.alias("is_pending"),
                replaced.alias("text"),
                state["original"].alias("original"),
            )

        def replace_pairs(state: Column) -> Column:
            return state.withField(
                "rest", regexp_replace(state["text"], pattern, replacement)
            )

        return let(let(page, replace_pairs), flag_pending)

    def finalize(state: Column) -> Column:
        text = when(state["is_pending"], state["original"]).otherwise(state["text"])
        return struct(state["is_pending"].alias("is_pending"), text.alias("text"))

    # Chain the steps instead of nesting them: Spark cannot pass the results of nested lambdas to a Python UDF.
    return let(reduce(apply_rule, _SHALLOW_RULES, let(markup, init_state)), finalize)


def _resolve_with_stack(text: str) -> str:
    if "{{" in text:
        text = _remove_spans(text, _find_balanced_spans(text, _TEMPLATE_DELIMITERS))
    if "{|" in text:
        text = _remove_spans(text, _find_balanced_spans(text, _TABLE_DELIMITERS))
    return _remove_spans(text, _find_link_markup_spans(text))


def _opener_positions(run: re.Match) -> range:
    return range(run.start() + len(run[0]) % 2, run.end(), 2)


def _find_balanced_spans(text: str, delimiters: re.Pattern) -> Iterator[Span]:
    stack: list[int] = []
    for match in delimiters.finditer(text):
        if match[1]:
            stack += _opener_positions(match)
        elif stack:
            yield stack.pop(), match.end()


@dataclass
class _OpenLink:
    """The start offsets of an unclosed link and its label, and the prefix of each after resolving nested links."""

    start: int
    label_start: int
    head: str = ""
    label_head: str = ""

    def read(self, content: str) -> None:
        self.head += content[: _MAX_PREFIX_LENGTH - len(self.head)]
        self.label_head += content[: _MAX_PREFIX_LENGTH - len(self.label_head)]


def _find_link_markup_spans(text: str) -> Iterator[Span]:
    stack: list[_OpenLink] = []
    cursor = 0
    for match in _LINK_DELIMITERS.finditer(text):
        if stack:
            stack[-1].read(
                text[
                    cursor : _opener_positions(match)[0] if match[1] else match.start()
                ]
            )
        cursor = match.end()
        if match[1]:
            stack += (_OpenLink(start, start + 2) for start in _opener_positions(match))
        elif stack and match[0] == "|":
            stack[-1].read("|")
            stack[-1].label_start, stack[-1].label_head = cursor, ""
        elif stack:
            link = stack.pop()
            if _HIDDEN_LINK_PREFIX.match(link.head):
                yield link.start, cursor
                continue
            yield from ((link.start, link.label_start), match.span())
            if stack:
                stack[-1].read(link.label_head)


def _remove_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for start, end in sorted(spans):
        if start >= cursor:
            parts.append(text[cursor:start])
            cursor = end
    return "".join([*parts, text[cursor:]])
