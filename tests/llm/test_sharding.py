import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_same_rows
from tests.frames import create_df
from tests.llm.samples import edge_case_rows, create_documents_df, prose
from textlens.llm import queries
from textlens.llm.sharding import assign_shards, link_by_longest_line

LINK_SCHEMA = "doc_id bigint, other_id bigint"


def validate_and_get_shard_sizes(assignments, rows):
    """Assert that every row has one slot and that slots are contiguous, then return each shard's size in bytes."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_same_rows(
        [row[:3] for row in assignments],
        [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded_rows],
    )
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [shard_sizes[shard] for shard in range(len(shard_sizes))]


def test_label_propagation_reduces_edge_cut_within_quotas(spark):
    rng = random.Random(0)
    rows = [(n, prose(n, 10)) for n in range(2000)]
    links = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(2000) for _ in range(3)
    ]
    documents_df = create_documents_df(spark, rows)
    links_df = create_df(spark, [*links, (1, None), (2, 9999)], LINK_SCHEMA)

    def count_cut_edges(rounds):
        assignments = assign_shards(
            documents_df, links_df, shards=4, tolerance=0.02, rounds=rounds
        ).collect()
        shard_sizes = validate_and_get_shard_sizes(assignments, rows)
        shard_by_doc = {row.doc_id: row.shard for row in assignments}
        assert shard_sizes == pytest.approx([sum(shard_sizes) / 4] * 4, rel=0.02)
        return sum(shard_by_doc[src] != shard_by_doc[dst] for src, dst in links)

    assert count_cut_edges(rounds=4) < 0.35 * count_cut_edges(rounds=0)


def test_hub_node_and_large_duplicate_group_do_not_skew_shards(spark):
    rows = [(n, prose(0 if n % 3 == 0 else n, 10)) for n in range(3000)]
    hub_links_df = create_df(spark, [(n, 1) for n in range(3000)], LINK_SCHEMA)
    shard_sizes = validate_and_get_shard_sizes(
        assign_shards(
            create_documents_df(spark, rows), hub_links_df, rounds=2
        ).collect(),
        rows,
    )
    assert shard_sizes == pytest.approx([sum(shard_sizes) / 8] * 8, rel=0.01)


def test_duplicate_groups_span_minimum_number_of_shards(spark):
    seeds = [0] * 33 + [1] * 14 + [2] * 11 + [3] * 2
    rows = [
        (n, prose(seeds[n % 100] if n % 100 < len(seeds) else n, 20)[:60])
        for n in range(6000)
    ]
    assignments = assign_shards(
        create_documents_df(spark, rows), create_df(spark, [], LINK_SCHEMA), rounds=0
    ).collect()
    assert validate_and_get_shard_sizes(assignments, rows) == pytest.approx(
        [6000 * 61 / 8] * 8, rel=0.01
    )
    group_shard_pairs = {
        (seeds[row.doc_id % 100], row.shard)
        for row in assignments
        if row.doc_id % 100 < len(seeds)
    }
    assert Counter(seed for seed, _ in group_shard_pairs) == {0: 3, 1: 2, 2: 1, 3: 1}


def test_label_propagation_matches_neighbour_voting_without_binding_quotas(spark):
    rng = random.Random(1)
    rows = [(n, prose(n, 10)) for n in range(300)]
    links = [rng.sample(range(300), 2) for _ in range(500)]
    documents_df = create_documents_df(spark, rows)
    links_df = create_df(spark, links, LINK_SCHEMA)

    def get_assignments(rounds):
        assignments_df = assign_shards(
            documents_df, links_df, shards=3, tolerance=9, rounds=rounds
        )
        return dict(assignments_df.select("doc_id", "shard").collect())

    shard_by_doc = get_assignments(0)
    for step in (1, -1):
        votes = defaultdict(Counter)
        for src, dst in (*links, *(link[::-1] for link in links)):
            votes[src][shard_by_doc[dst]] += 1
        for node, node_votes in votes.items():
            if (
                max(node_votes.values())
                == node_votes[(shard_by_doc[node] + step) % 3]
                > node_votes[shard_by_doc[node]]
            ):
                shard_by_doc[node] = (shard_by_doc[node] + step) % 3
    assert get_assignments(2) == shard_by_doc


def test_edge_case_rows_are_linked_and_sharded(spark):
    rows = [*edge_case_rows(), (50, f"a preface\n{prose(2)}")]
    documents_df = create_documents_df(spark, rows, "size", "node", "shard", "line")
    links_df = link_by_longest_line(documents_df)
    assert links_df.collect() == [(50, -5)]
    assert (
        len(
            validate_and_get_shard_sizes(
                assign_shards(documents_df, links_df, shards=3).collect(), rows
            )
        )
        == 3
    )


def test_empty_input_and_invalid_parameters(spark):
    empty_df = create_documents_df(spark, [])
    assert assign_shards(empty_df, link_by_longest_line(empty_df)).collect() == []
    with pytest.raises(ValueError):
        assign_shards(empty_df, create_df(spark, [], LINK_SCHEMA), shards=0)


def test_shard_documents_query(spark, corpus, corpus_texts):
    assignments = queries.shard_documents(spark, corpus).collect()
    shard_sizes = validate_and_get_shard_sizes(assignments, corpus_texts.items())
    assert shard_sizes == pytest.approx([sum(shard_sizes) / 8] * 8, rel=0.01)
    assert len({(corpus_texts[row.doc_id], row.shard) for row in assignments}) == len(
        set(corpus_texts.values())
    )
    assert {(row.law, row.grown_shard) for row in assignments} == {("bytes", None)}
