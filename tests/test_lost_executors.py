"""Results must not change when the executors' shuffle output and cached blocks vanish during a job."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_same_rows
from textlens.queries import corpus, ratings, wiki

JOBS = (
    wiki.wiki_lsa_report,
    wiki.resolve_redirects,
    corpus.assign_doc_ids,
    corpus.guessed_term_matrix,
    corpus.split_sentences,
    ratings.review_classifier,
)


@pytest.mark.parametrize("query", JOBS, ids=lambda query: query.__name__)
def test_jobs_survive_a_loss_after_every_step(spark, tables, run, monkeypatch, query):
    undisturbed = run(query)
    environment = spark._jsc.sc().env()
    losses = []

    def then_lose_everything(step):
        def disturbed(*arguments, **options):
            result = step(*arguments, **options)
            environment.mapOutputTracker().removeOutputsOnExecutor(
                environment.executorId()
            )
            for rdd_id in spark._jsc.getPersistentRDDs():
                environment.blockManager().master().removeRdd(rdd_id, True)
            losses.append(step)
            return result

        return disturbed

    frame_class = type(spark.range(0))
    for name in ("checkpoint", "toArrow"):
        monkeypatch.setattr(
            frame_class, name, then_lose_everything(getattr(frame_class, name))
        )
    if query is wiki.resolve_redirects:
        monkeypatch.setattr(
            DataFrameWriter, "parquet", then_lose_everything(DataFrameWriter.parquet)
        )
    assert_same_rows(query(spark, tables).collect(), undisturbed, 1e-7)
    assert losses
