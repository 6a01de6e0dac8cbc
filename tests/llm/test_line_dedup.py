import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import edit_distance
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, prose
from textlens.llm import line_dedup, queries
from textlens.llm.edit_distance import LineBatch, bounded_edit_distance
from textlens.llm.line_dedup import LineMatchConfig, dedup_lines, find_repeated_lines


def brute_force_dedup_lines(rows, config):
    seen_lines = set()

    def is_near_duplicate(line):
        candidates = (
            other
            for other in seen_lines
            if min(len(line), len(other)) >= config.min_length
        )
        return any(
            bounded_edit_distance(line, other, config.max_edits) <= config.max_edits
            for other in candidates
        )

    for doc_id, text in sorted(rows):
        lines = text.split("\n") if text else []
        kept_lines = []
        exact_count = 0
        near_count = 0
        for line in lines:
            if not line.strip(" \t\x0b\x0c\r"):
                kept_lines.append(line)
                continue
            if line in seen_lines:
                exact_count += 1
            elif is_near_duplicate(line):
                near_count += 1
            else:
                kept_lines.append(line)
            seen_lines.add(line)
        yield doc_id, text and "\n".join(kept_lines), len(
            lines
        ), exact_count, near_count


def apply_random_edits(line, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 6))
@settings(max_examples=1000, deadline=None, database=None)
def test_bounded_edit_distance_matches_brute_force(left, right, limit):
    assert bounded_edit_distance(left, right, limit) == min(
        edit_distance(left, right), limit + 1
    )


@pytest.mark.parametrize("limit", [0, 1, 2, 5, 30, 31])
def test_vectorized_edit_distances_match_brute_force(limit):
    rng = random.Random(limit)
    lines = [
        apply_random_edits(
            rng.choice(["", "ab" * 9, prose(0, 8)]), rng.randint(0, 5), rng
        )
        for _ in range(45)
    ]
    left_indices, right_indices = np.divmod(np.arange(len(lines) ** 2), len(lines))
    expected = [
        min(edit_distance(left, right), limit + 1) for left in lines for right in lines
    ]
    assert (
        LineBatch(lines).distances(left_indices, right_indices, limit).tolist()
        == expected
    )
    assert (
        LineBatch([]).distances(left_indices[:0], right_indices[:0], limit).tolist()
        == []
    )


@pytest.mark.parametrize(
    "match",
    [LineMatchConfig(), LineMatchConfig(3, 8, block_lines=6, crowded_blocks=99)],
    ids=["plain", "tiled"],
)
def test_dedup_lines_matches_brute_force(spark, match):
    rng = random.Random(0)
    base_lines = [prose(n, rng.randint(2, 9)) for n in range(40)] + ["ab" * 12]
    lines = [
        apply_random_edits(rng.choice(base_lines), rng.randint(0, 6), rng)
        for _ in range(700)
    ]
    lines += [
        f"Posted by user {rng.randrange(10**6)} in the general forum"
        for _ in range(250)
    ] + ["", " "] * 25
    rng.shuffle(lines)
    long_line = prose(99, 20_000, words_per_line=20_000)
    texts = ["\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)]
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                long_line,
                f"x{long_line}y",
                f"xx{long_line[:-2]}",
            ]
        )
    )
    assert_same_rows(
        dedup_lines(create_documents_df(spark, rows), match).collect(),
        brute_force_dedup_lines(rows, match),
    )


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    rng, postings = random.Random(0), []

    def fill_template(template):
        return template.format(*(f"{rng.getrandbits(32):x}" for _ in range(2)))

    templates = [
        "Posted by the registered user {}{} in the general forum",
        "{} wrote this to {}",
    ]
    lines = [fill_template(template) for template in templates for _ in range(300)]
    rows = list(
        enumerate(
            [
                *lines,
                *(
                    apply_random_edits(line, rng.randint(1, 3), rng)
                    for line in lines[::6]
                ),
            ]
        )
    )
    original_deal_into_tiles = line_dedup.deal_into_tiles
    monkeypatch.setattr(
        line_dedup,
        "deal_into_tiles",
        lambda *args: postings.extend(args[0].collect())
        or original_deal_into_tiles(*args),
    )
    config = LineMatchConfig(block_lines=20, crowded_blocks=1)
    assert_same_rows(
        dedup_lines(create_documents_df(spark, rows), config).collect(),
        brute_force_dedup_lines(rows, config),
    )

    posting_counts = Counter(row.key for row in postings)
    active_counts = Counter(row.key for row in postings if row.active)
    assert (
        sum(posting_counts[key] * active_counts[key] for key in posting_counts)
        < 300**2 / 2
    )


def test_lines_differing_by_short_number_avoid_all_pairs_comparison(spark, monkeypatch):
    rng, postings = random.Random(0), []
    lines = [
        f"Posted by the registered user {rng.randrange(10**7, 10**8)} in the general forum"
        for _ in range(500)
    ]
    rows = list(
        enumerate(
            [
                *lines,
                *(
                    line[:30] + apply_random_edits(line[30:38], 2, rng) + line[38:]
                    for line in lines[::10]
                ),
            ]
        )
    )
    original_deal_into_tiles = line_dedup.deal_into_tiles
    monkeypatch.setattr(
        line_dedup,
        "deal_into_tiles",
        lambda *args: postings.extend(args[0].collect())
        or original_deal_into_tiles(*args),
    )
    config = LineMatchConfig(block_lines=100)
    assert_same_rows(
        dedup_lines(create_documents_df(spark, rows), config).collect(),
        brute_force_dedup_lines(rows, config),
    )

    posting_counts = Counter(row.key for row in postings)
    active_counts = Counter(row.key for row in postings if row.active)
    assert (
        sum((posting_counts[key] - 1) * active_counts[key] for key in posting_counts)
        < len(rows) ** 2 / 20
    )


def test_null_ids_duplicate_ids_and_column_name_collisions(spark, either_route):
    rows = [
        (1, "first\nown"),
        (None, "first"),
        (2, "twice\nown"),
        (2, "twice\nown"),
        (3, "both\na"),
        (3, "both\nb"),
    ]
    actual = dedup_lines(
        create_documents_df(spark, rows, "row", "removed", "n_lines")
    ).collect()
    assert {(row.row, row.removed) for row in actual} == {("mine", "mine")}
    assert_same_rows(
        [row[:2] for row in actual if row.doc_id != 3],
        [(None, "first"), (1, "own"), *[(2, "twice")] * 2],
    )
    assert sorted(
        line for row in actual if row.doc_id == 3 for line in row.text.split("\n")
    ) == ["a", "b", "both"]


def test_repeated_lines_reference_their_original(spark):
    line = "All rights reserved since 2024"
    rows = [(1, f"title\n{line}"), (2, line.replace("24", "31")), (3, line)]
    repeated_df = find_repeated_lines(create_documents_df(spark, rows))
    actual_df = repeated_df.select(
        "place.doc_id", "original.doc_id", "original.line_no", "distance"
    )
    assert_same_rows(actual_df.collect(), [(2, 1, 1, 2), (3, 1, 1, 0)])


def test_empty_input_and_invalid_parameters(spark):
    assert dedup_lines(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        LineMatchConfig(max_edits=3, min_length=3)


def test_remove_repeated_lines_query(spark, corpus, corpus_texts):
    actual = queries.remove_repeated_lines(spark, corpus).fillna("").collect()
    assert_same_rows(
        actual, brute_force_dedup_lines(corpus_texts.items(), LineMatchConfig())
    )
