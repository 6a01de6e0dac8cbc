import numpy as np
import pyarrow as pa
import pytest

from tests.frames import create_df
from tests.test_svd import to_sparse_rows_df, random_sparse_matrix
from textlens import pieces
from textlens.functions import brackets
from textlens.operators import analysis, drift, lsa
from textlens.operators.sparse import Basis


@pytest.fixture
def small_pieces(monkeypatch):
    monkeypatch.setattr(pieces, "PIECE_BYTES", 4_000)


def collect_with_batch_count(build_df, monkeypatch):
    """Collect ``build_df()`` and return the number of batches emitted by its ``mapInArrow`` step, plus the rows."""
    df_class = type(unpatched_df := build_df())
    batch_count = unpatched_df.sparkSession.sparkContext.accumulator(0)
    map_in_arrow = df_class.mapInArrow

    def counting_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df,
            lambda batches: (batch_count.add(1) or batch for batch in func(batches)),
            schema,
        )

    monkeypatch.setattr(df_class, "mapInArrow", counting_map_in_arrow)
    rows = build_df().collect()
    return batch_count.value, rows


def test_blocks_respect_size_limit_and_preserve_rows_in_order(small_pieces):
    batch = pa.record_batch(
        {"text": ["x" * length for length in [*range(300), 9_000, 0]]}
    )
    blocks = list(pieces.in_pieces([batch]))
    assert pa.concat_batches(blocks) == batch
    assert all(block.nbytes <= 4_000 or len(block) == 1 for block in blocks)


def test_terms_are_counted_in_blocks(spark, small_pieces, monkeypatch):
    # Synthetic test data.
    doc_terms = [
        (doc_id, [f"t{term % 7}" for term in range(doc_id)]) for doc_id in range(200)
    ]
    documents_df = create_df(
        spark, doc_terms, "doc_id bigint, terms array<string>"
    ).coalesce(1)
    batch_count, rows = collect_with_batch_count(
        lambda: analysis.count_terms(documents_df), monkeypatch
    )
    expected_counts = {
        doc_id: {term: terms.count(term) for term in terms}
        for doc_id, terms in doc_terms
    }
    assert {
        row.doc_id: dict(map(tuple, row.bag)) for row in rows
    } == expected_counts and batch_count > 25


def test_block_size_accounts_for_output_embeddings(spark, small_pieces, monkeypatch):
    dense = random_sparse_matrix(200, 10)
    basis = np.random.default_rng(0).normal(size=(10, 100))
    matrix_df = to_sparse_rows_df(spark, dense).coalesce(1)
    batch_count, rows = collect_with_batch_count(
        lambda: Basis(spark, basis).project(matrix_df, ["id"]), monkeypatch
    )
    np.testing.assert_allclose(
        [row.embedding for row in sorted(rows)], dense @ basis, atol=1e-9
    )
    assert batch_count >= 200 * 800 / 4_000


def track_block_count(spark, module, monkeypatch):
    """Patch ``module.in_pieces`` and return an accumulator counting the blocks it yields across tasks."""
    block_count = spark.sparkContext.accumulator(0)
    in_pieces = pieces.in_pieces
    monkeypatch.setattr(
        module,
        "in_pieces",
        lambda batches: (block_count.add(1) or block for block in in_pieces(batches)),
    )
    return block_count


def test_markup_is_resolved_in_blocks(spark, small_pieces, monkeypatch):
    # Synthetic test data: every third page is nested too deeply for the regular expressions.
    depths = [12 if page % 3 == 0 else 1 for page in range(500)]
    markup = [
        (page, "{{a" * depth + "}}" * depth + f"[[b|page {page}]]")
        for page, depth in enumerate(depths)
    ]
    pages_df = create_df(
        spark, [*markup, (500, None)], "page int, text string"
    ).coalesce(1)
    block_count = track_block_count(spark, brackets, monkeypatch)
    resolved = dict(
        pages_df.select("page", brackets.resolve_brackets(pages_df["text"])).collect()
    )
    assert (
        resolved == {page: f"page {page}" for page in range(500)} | {500: None}
        and block_count.value > 4
    )


def create_concept_model(spark, directions):
    rows = [
        (term_id, f"t{term_id}", direction.tolist())
        for term_id, direction in enumerate(directions)
    ]
    terms_df = create_df(
        spark, rows, "term_id int, term string, direction array<double>"
    ).coalesce(1)
    return lsa.ConceptModel(
        [2.0] * directions.shape[1], 1e3, terms_df.drop("direction"), terms_df, None
    )


def test_term_vectors_are_normalized_in_blocks(spark, small_pieces, monkeypatch):
    directions = np.random.default_rng(0).normal(size=(300, 20))
    block_count = track_block_count(spark, lsa, monkeypatch)
    unit_vectors = [
        row.vector
        for row in sorted(
            create_concept_model(spark, directions).term_vectors.collect()
        )
    ]
    np.testing.assert_allclose(
        unit_vectors, directions / np.linalg.norm(directions, axis=1, keepdims=True)
    )
    assert block_count.value >= directions.nbytes / 4_000


def test_concept_drift_is_computed_in_blocks(spark, small_pieces, monkeypatch):
    directions = np.linalg.qr(np.random.default_rng(0).normal(size=(300, 20))).Q
    block_count = track_block_count(spark, drift, monkeypatch)
    rows = sorted(
        drift.concept_drift(
            create_concept_model(spark, directions),
            create_concept_model(spark, directions[:, ::-1]),
        ).collect()
    )
    assert [row.old_concept for row in rows] == [*reversed(range(20))]
    assert [row.similarity for row in rows] == pytest.approx(
        [1.0] * 20
    ) and block_count.value >= 2 * directions.nbytes / 4_000
