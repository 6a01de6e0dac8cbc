"""Document fingerprints as Merkle trees, in built-in functions only.

The leaves are a text's paragraphs, which line feeds separate. Runs of paragraphs form sections, and the
sections form the root. Equal roots mean equal texts; where two roots differ, only the sections whose
hashes differ need to be opened to find the edit.

A section ends after a blank paragraph, or after one whose hash starts with a low digit. As its borders
depend on content and not on position, inserting a paragraph leaves the other sections as they were.
Paragraphs are cut into phrases in the same spirit, so that an edit is also found, and weighed, inside a long one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from textlens.functions.binding import let
from textlens.llm.columns import (
    WORD_PATTERN,
    indices,
    sanitize_text,
    with_struct_fields,
)

# A phrase runs up to a mark, a space after one of the letters a to e, or the paragraph's end, 200 code points at most.
PHRASE_PATTERN = r"(?s).{0,199}?(?:[.,;:!?。，\n]|(?<=[a-e]) )|.{200}"

# One hash in four sorts below this, so a section has four paragraphs on average.
_SECTION_BOUNDARY = "4"


def merkle_tree(text: Column | str) -> Column:
    """The tree of a whole text, as a struct of ``root`` and ``sections``. A null text is empty.

    A section has a ``hash``, the number of its ``first`` paragraph, from 0, and ``leaves``. A leaf has a
    ``hash``, a ``length``, which is the paragraph's code points plus one for its end, and ``phrases``, each with
    a hash and a length too. Hashes are SHA-256 in hex, but those of phrases have 64 bits.
    """

    def phrase(content: Column) -> Column:
        return struct(
            xxhash64(content).alias("hash"), F.length(content).alias("length")
        )

    def leaf(paragraph: Column) -> Column:
        phrases = transform(
            regexp_extract_all(concat(paragraph, lit("\n")), lit(PHRASE_PATTERN), 0),
            phrase,
        )
        length = F.length(paragraph) + 1
        return struct(
            _hash_node("paragraph", paragraph).alias("hash"),
            length.alias("length"),
            phrases.alias("phrases"),
        )

    def sections(paragraphs: Column) -> Column:
        return let(
            transform(paragraphs, leaf),
            lambda leaves: _build_sections(paragraphs, leaves),
        )

    def root(found: Column) -> Column:
        return struct(
            _hash_node("document", concat_ws("", found["hash"])).alias("root"),
            found.alias("sections"),
        )

    return let(let(split(sanitize_text(text), "\n"), sections), root)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Add the ``root`` and ``sections`` of each document's :func:`merkle_tree`.

    Rows are hashed one by one, so repeated rows, null ids and empty tables need no care. Null and empty
    texts share one fingerprint, and long ones are hashed whole in linear time. Columns named like a
    result are replaced, and others are kept.
    """
    return with_struct_fields(documents, merkle_tree("text"))


def tree_similarity(tree: Column, other: Column) -> Column:
    """The share, from 0 to 1, of two trees' code points that lie in phrases which both hold. Repeats each count."""

    def phrases(of: Column, side: int) -> Column:
        found = flatten(flatten(of["sections"]["leaves"])["phrases"])
        return transform(found, lambda phrase: phrase.withField("side", lit(side)))

    def shared(both: Column) -> Column:
        def ends_run(at: Column) -> Column:
            return ~both[at].eqNullSafe(get(both, at + 1))

        def matched(ends: Column) -> Column:
            # Where one side's run of a phrase is followed by the other's, the shorter run is matched.
            def weight(last: Column, number: Column) -> Column:
                runs = (
                    last - coalesce(get(ends, number - 1), lit(-1)),
                    get(ends, number + 1) - last,
                )
                goes_on = both[last]["hash"] == get(both, last + 1)["hash"]
                return when(
                    goes_on, least(*runs).cast("bigint") * both[last]["length"]
                ).otherwise(0)

            return _array_sum(transform(ends, weight))

        return (
            2
            * let(F.filter(indices(size(both)), ends_run), matched)
            / _array_sum(both["length"])
        )

    overlap = let(sort_array(concat(phrases(tree, 0), phrases(other, 1))), shared)
    return when(tree["root"] == other["root"], 1.0).otherwise(overlap)


def find_first_edit(tree: Column, other: Column) -> Column:
    """Where two texts first differ, or null if they are equal. Only the first differing branch is opened.

    Gives a struct of the ``section`` and the ``paragraph``, from 0, and the ``start`` of the phrase in code points.
    """

    def in_section(section: Column) -> Column:
        ours, theirs = (
            get(side["sections"], section)["leaves"] for side in (tree, other)
        )

        def in_paragraph(step: Column) -> Column:
            own_phrases, other_phrases = (
                get(leaves, step)["phrases"] for leaves in (ours, theirs)
            )
            equal_phrases = F.slice(
                own_phrases,
                1,
                _count_leading_equal_branches(own_phrases, other_phrases),
            )
            paragraph = (
                size(flatten(F.slice(tree["sections"], 1, section)["leaves"])) + step
            )
            before = _array_sum(
                F.slice(flatten(tree["sections"]["leaves"]), 1, paragraph)["length"]
            )
            start = before + coalesce(_array_sum(equal_phrases["length"]), lit(0))
            return struct(
                section.alias("section"),
                paragraph.alias("paragraph"),
                start.alias("start"),
            )

        return let(_count_leading_equal_branches(ours, theirs), in_paragraph)

    return when(
        tree["root"] != other["root"],
        let(
            _count_leading_equal_branches(tree["sections"], other["sections"]),
            in_section,
        ),
    )


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two results of :func:`fingerprint_documents` by ``doc_id``, without their texts.

    Returns ``doc_id``, ``change``, ``section`` and ``paragraph``, both counted from 0. A paragraph is
    ``removed`` if the differing sections hold it only before, and ``added`` if only after; its numbers are
    those of that version. A paragraph that merely moved is neither. A document that one side lacks is
    removed or added whole. Rows with one id count as one document, and rows with a null id are ignored.
    """
    old, new = (
        side.filter(col("doc_id").isNotNull()).select(
            "doc_id", col("root").alias("hash"), "sections"
        )
        for side in (before, after)
    )

    def differing(ours: DataFrame, theirs: DataFrame) -> tuple[DataFrame, DataFrame]:
        keys = ["doc_id", "hash"]
        return ours.join(theirs.select(keys), keys, "left_anti"), theirs.join(
            ours.select(keys), keys, "left_anti"
        )

    def open_roots(roots: DataFrame) -> DataFrame:
        found = roots.select(
            "doc_id", posexplode("sections").alias("section", "branch")
        )
        return found.select("doc_id", "section", "branch.*")

    def open_sections(sections: DataFrame) -> DataFrame:
        found = sections.select(
            "doc_id", "section", "first", posexplode("leaves").alias("step", "leaf")
        )
        return found.select(
            "doc_id",
            "section",
            (col("first") + col("step")).alias("paragraph"),
            "leaf.hash",
        )

    sections = map(open_roots, differing(old, new))
    removed, added = differing(*map(open_sections, differing(*sections)))
    changes = removed.withColumn("change", lit("removed")).union(
        added.withColumn("change", lit("added"))
    )
    return changes.select("doc_id", "change", "section", "paragraph").distinct()


def _array_sum(numbers: Column) -> Column:
    return aggregate(
        numbers, lit(0).cast("bigint"), lambda total, number: total + number
    )


def _count_leading_equal_branches(ours: Column, theirs: Column) -> Column:
    """How many branches at the start of two lists have equal hashes. A missing list has none."""
    are_equal = zip_with(
        ours["hash"], theirs["hash"], lambda one, other: one.eqNullSafe(other)
    )
    return coalesce(
        array_position(concat(are_equal, lit([False])), False).cast("int") - 1, lit(0)
    )


def _hash_node(level: str, content: Column) -> Column:
    """Naming the level keeps a paragraph that spells out some hashes from passing for their section."""
    return sha2(concat(lit(f"{level}:"), content), 256)


def _build_sections(paragraphs: Column, leaves: Column) -> Column:
    def ends_section(at: Column) -> Column:
        return (
            (at == size(leaves) - 1)
            | (leaves[at]["hash"] < _SECTION_BOUNDARY)
            | ~paragraphs[at].rlike(WORD_PATTERN)
        )

    def cut(ends: Column) -> Column:
        def section(last: Column, number: Column) -> Column:
            first = coalesce(get(ends, number - 1) + 1, lit(0))
            own = F.slice(leaves, first + 1, last - first + 1)
            joined = _hash_node("section", concat_ws("", own["hash"]))
            return struct(
                joined.alias("hash"), first.alias("first"), own.alias("leaves")
            )

        return transform(ends, section)

    return let(F.filter(indices(size(leaves)), ends_section), cut)
