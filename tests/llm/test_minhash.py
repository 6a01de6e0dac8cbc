import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.frames import create_df
from tests.llm.samples import edge_case_rows, create_documents_df, prose
from textlens.llm import minhash, queries, queries_sql
from textlens.llm.components import EDGE_SCHEMA, connected_components
from textlens.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    mark_near_duplicates,
    near_duplicate_groups,
)
from textlens.llm.shingles import Shingles
from textlens.llm.staging import workspace


def get_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(rows, width):
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    groups = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    for (doc_id, _), doc_group, shingles in zip(rows, groups, shingle_sets):
        component_id = min(
            (
                n
                for (n, _), group in zip(rows, groups)
                if group == doc_group and n is not None
            ),
            default=None,
        )
        yield doc_id, len(shingles), component_id, doc_id == component_id


def families():
    """Return rows covering near-duplicate scenarios.

    Includes variants of one text at a range of similarities, a chain of overlapping texts whose
    endpoints are disjoint, and many texts that share a passage.
    """
    rng = random.Random(0)
    base_words = prose(100, 200).split()
    chain_words = prose(101, 400).split()

    def make_variant(num_edits):
        edit_positions = set(rng.sample(range(len(base_words)), num_edits))
        return " ".join(
            f"new{rng.random()}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        )

    texts = [make_variant(n % 16) for n in range(90)] + [
        " ".join(base_words).upper()
    ] * 60
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 8)]
    texts += [f"{prose(102, 60)} {prose(200 + n, n)}" for n in range(30)] + [
        "one two",
        "ONE\ttwo",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts, start=100),
        (None, " ".join(base_words)),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "method",
    [
        MinHash(),
        MinHash(shingle_words=2, block_texts=7),
        MinHash(shingle_words=2, crowd_outliers=0),
    ],
    ids=["plain", "tiled", "crowded"],
)
def test_mark_near_duplicates_matches_brute_force(spark, method):
    rows = families()
    marked_rows = mark_near_duplicates(
        create_documents_df(spark, rows, "digest", "node", "kept"), method
    ).collect()
    assert {(row.digest, row.node) for row in marked_rows} == {("mine", "mine")}
    actual = [
        (row.doc_id, row.n_shingles, row.component_id, row.kept) for row in marked_rows
    ]
    assert_same_rows(actual, brute_force_near_duplicates(rows, method.shingle_words))


def test_outliers_are_not_compared_with_every_group_member(spark, monkeypatch):
    rng = random.Random(0)
    base_words = [f"w{n}" for n in range(200)]
    postings = []

    def make_variant(num_edits):
        edit_positions = rng.sample(range(1, len(base_words) - 1, 2), num_edits)
        return " ".join(
            f"new{rng.random()}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        )

    members = [make_variant(2) for _ in range(200)]
    outliers = [make_variant(13) for _ in range(200)]
    rows = list(enumerate([*members, *outliers, f"{outliers[0]} again"]))
    original_deal_into_tiles = minhash.deal_into_tiles
    monkeypatch.setattr(
        minhash,
        "deal_into_tiles",
        lambda *args: postings.extend(args[0].collect())
        or original_deal_into_tiles(*args),
    )
    actual = near_duplicate_groups(
        create_documents_df(spark, rows, "row"), MinHash(shingle_words=2)
    ).collect()
    assert_same_rows(actual, brute_force_near_duplicates(rows, 2))

    posting_counts = Counter(row.key for row in postings)
    active_counts = Counter(row.key for row in postings if row.active)
    assert (
        sum(posting_counts[key] * active_counts[key] for key in posting_counts)
        < len(members) * len(outliers) / 2
    )


@pytest.mark.parametrize(
    "method", [MinHash(), MinHash(crowd_outliers=0)], ids=["plain", "crowded"]
)
def test_keeps_one_document_per_group_with_exact_threshold(spark, either_route, method):
    def make_text(prefix, num_words):
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    at_threshold = [(1, make_text("a", 84)), (2, make_text("a", 104))]
    below_threshold = [(3, make_text("b", 83)), (4, make_text("b", 104))]
    rows = [
        *at_threshold,
        *below_threshold,
        below_threshold[0],
        (5, None),
        (6, None),
        (None, "alone"),
    ]
    deduped_df = drop_near_duplicates(
        create_documents_df(spark, rows, "identity", "kept"), method
    )
    assert deduped_df.columns == ["doc_id", "text", "identity", "kept"]
    assert_same_rows(
        deduped_df.select("doc_id").collect(), [(1,), (3,), (4,), (5,), (6,), (None,)]
    )


def test_empty_input_and_invalid_parameters(spark):
    assert mark_near_duplicates(create_documents_df(spark, [])).collect() == []
    for kwargs in ({"shingle_words": 0}, {"similarity": 0}, {"coordinates": 4}):
        with pytest.raises(ValueError):
            MinHash(**kwargs)


def test_signature_collisions_follow_assumed_binomial_distribution():
    texts = [
        " ".join(f"w{pair}x{n}" for n in range(size))
        for pair in range(2000)
        for size in (40, 50)
    ]
    signatures = Shingles(pa.array(texts), 1).signatures(128)
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.8, abs=0.4)
    assert collisions.std() == pytest.approx(np.sqrt(128 * 0.8 * 0.2), abs=0.3)
    assert (
        collisions.min() >= MinHash().threshold > 70
        and MinHash(similarity=1).threshold == 128
    )


def test_connected_components_spanning_multiple_tasks(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 130)),
        (200, 200),
    ]
    with workspace(spark, "test") as stage:
        actual = connected_components(
            create_df(spark, edges, EDGE_SCHEMA), stage, links_per_task=8
        ).collect()
    assert_same_rows(
        actual,
        [*((n, 0) for n in range(1, 40)), *((n, 100) for n in [*range(101, 130), 150])],
    )


def test_find_near_duplicates_query(spark, corpus, corpus_sql):
    actual = queries.find_near_duplicates(spark, corpus).collect()
    assert_same_rows(actual, corpus_sql(queries_sql.NEAR_DUPLICATE_GROUPS))
