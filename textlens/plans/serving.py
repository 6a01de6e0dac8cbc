"""Build and load vector indexes for a saved concept model so that repeated request batches avoid a full scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from textlens.operators import search
from textlens.operators.lsa import ConceptModel
from textlens.operators.neighbours import RECALL, VectorIndex
from textlens.operators.ranking import TOP_N
from textlens.runtime import checkpoint
from textlens.sources.index_folder import IndexFolder
from textlens.sources.store import Store


def build_model_indexes(
    spark: SparkSession,
    model_path: str,
    sample_requests: DataFrame | None = None,
    key_col: str = "request_id",
    spaces: Sequence[str] = search.SPACES,
    target_recall: float = RECALL,
) -> ConceptModel:
    """Build any missing indexes for a saved model and return the model with its indexes attached.

    The indexes also enable approximate search for related documents. Approximate document search by ``terms``
    additionally requires ``sample_requests``, which are used to measure recall.
    """
    store = Store(spark, model_path)
    model = ConceptModel.read(store)
    for space in spaces:
        if IndexFolder.exists(spark, path := _index_path(store, space)):
            continue
        items = search.get_space_items(model, space)
        query_vectors = None
        if space == search.DOCUMENT_DIRECTIONS:
            query_vectors = items
        elif space == search.DOCUMENT_EMBEDDINGS and sample_requests is not None:
            query_vectors = checkpoint(
                search.concept_queries(model, sample_requests, key_col)
            )
        # Use TOP_N + 1 because some searches exclude the query item from its own results.
        VectorIndex.build(
            items,
            search.get_space_ranking(space, TOP_N + 1),
            path,
            query_vectors,
            target_recall,
        )
    return load_indexed_model(spark, model_path)


def load_indexed_model(spark: SparkSession, model_path: str) -> ConceptModel:
    """Load a saved model with its indexes, ignoring stale indexes built for earlier model versions."""
    store = Store(spark, model_path)
    model = ConceptModel.read(store)
    for space in search.SPACES:
        if IndexFolder.exists(spark, path := _index_path(store, space)):
            model.indexes[space] = VectorIndex(spark, path)
    return model


def _index_path(store: Store, space: str) -> str:
    return f"{store.path}/indexes/{store.version}/{space}"
