import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import pytest

from tests.compare import assert_same_rows
from tests.frames import create_df
from tests.llm.samples import edge_case_rows, create_documents_df, prose
from textlens.llm.merkle import (
    PHRASE_PATTERN,
    fingerprint_documents,
    find_first_edit,
    tree_similarity,
    locate_edits,
    merkle_tree,
)


def expected_root_hash(text):
    def hash_node(level, content):
        return sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for paragraph in text.split("\n"):
        leaf_hash = hash_node("paragraph", paragraph)
        sections[-1] += leaf_hash
        if leaf_hash[0] in "0123" or not paragraph.strip(" \t\x0b\x0c\r"):
            sections.append("")
    return hash_node(
        "document",
        "".join(
            hash_node("section", leaf_hashes) for leaf_hashes in sections if leaf_hashes
        ),
    )


def test_root_hashes_match_python_reference(spark):
    rows = edge_case_rows()
    fingerprints_df = fingerprint_documents(
        create_documents_df(spark, rows, "root", "hash").repartition(2)
    )
    assert not re.search(
        "Python|Arrow", fingerprints_df._jdf.queryExecution().executedPlan().toString()
    )
    trees = fingerprints_df.collect()
    expected = [
        (doc_id, expected_root_hash(text or ""), "mine") for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, row.root, row.hash) for row in trees], expected)
    assert len({row.root for row in trees}) == len({text or "" for _, text in rows})
    for row in trees:
        assert (
            sum(leaf.length for section in row.sections for leaf in section.leaves)
            == len(row.text or "") + 1
        )


def test_tree_similarity(spark):
    cases = [
        (None, "", 1.0),
        ("abc\ndef", "abc\ndef", 1.0),
        ("abc\ndef", "abc\nxyz", 0.5),
        ("abcdefg\nx", "abcdefg", 16 / 18),
        ("abc", "", 0.0),
        ("a\nb", "b\na\na", 0.8),
        ("x" * 10_000, "x" * 10_001, 20_000 / 20_003),
    ]
    pairs_df = create_df(spark, cases, "one string, other string, expected double")
    for expected, actual in pairs_df.select(
        "expected", tree_similarity(merkle_tree("one"), merkle_tree("other"))
    ).collect():
        assert actual == pytest.approx(expected)


def test_similarity_and_first_edit_match_python_reference(spark):
    rng = random.Random(0)
    cases = [("a\nb", "a\nb\nc"), ("a\n\nb", "a\n"), ("same", "same"), ("", "😀, b")]
    for seed in range(60):
        text = prose(seed, 300, words_per_line=rng.choice([5, 300]))
        pos = rng.randrange(len(text))
        cases.append(
            (
                text,
                text[:pos]
                + rng.choice(["", "\n", "new", text])
                + text[pos + rng.randrange(1, 900) :],
            )
        )
    trees = merkle_tree("one"), merkle_tree("other")
    actual = (
        create_df(spark, cases, "one string, other string")
        .select(tree_similarity(*trees), find_first_edit(*trees))
        .collect()
    )
    for pair, (similarity, edit) in zip(cases, actual, strict=True):
        left, right = (re.findall(PHRASE_PATTERN, text + "\n") for text in pair)
        shared_text = "".join((Counter(left) & Counter(right)).elements())
        common_prefix = "".join(commonprefix([left, right]))
        assert similarity == pytest.approx(
            2 * len(shared_text) / len("".join(left + right))
        )
        assert (edit and edit[1:]) == (
            None if left == right else (common_prefix.count("\n"), len(common_prefix))
        )


def test_locate_edits_reports_added_and_removed_paragraphs(spark):
    lines = prose(0, 1200).split("\n")
    text = "\n".join(lines)
    text_with_insertion = "\n".join([*lines[:7], "a new paragraph", *lines[7:]])
    old_rows = [
        (1, text),
        (2, text),
        (2, text),
        (3, text),
        (4, "gone"),
        (5, None),
        (None, "x"),
    ]
    new_rows = [
        (1, text),
        (2, text.replace(lines[30], "changed")),
        (3, text_with_insertion),
        (5, ""),
        (6, "new"),
        (None, "y"),
    ]
    old_df, new_df = (
        fingerprint_documents(create_documents_df(spark, rows, "section", "change"))
        for rows in (old_rows, new_rows)
    )

    expected = [
        (2, "removed", 30),
        (2, "added", 30),
        (3, "added", 7),
        (4, "removed", 0),
        (6, "added", 0),
    ]
    assert_same_rows(locate_edits(old_df, new_df).drop("section").collect(), expected)
    section_hashes = [
        {section.hash for section in df.filter("doc_id = 3").first().sections}
        for df in (old_df, new_df)
    ]
    assert (
        len(section_hashes[0]) > 8 and len(section_hashes[0] - section_hashes[1]) <= 1
    )


def test_empty_input(spark):
    empty_df = fingerprint_documents(create_documents_df(spark, []))
    assert empty_df.collect() == locate_edits(empty_df, empty_df).collect() == []
