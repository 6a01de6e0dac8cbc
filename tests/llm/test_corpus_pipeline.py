"""End-to-end tests for the corpus pipeline. All documents, including toxic and low-quality ones, are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.samples import edge_case_rows, create_documents_df, prose
from textlens.llm import staging

FOOTER_TEMPLATE = "Subscribe to the newsletter of {}"
CLEAN_TEXTS = {n: prose(n, 100) for n in range(100, 160)}


@pytest.fixture
def folder(spark, tmp_path):
    toxic_texts = {n: f"{prose(n)} idiot" for n in range(200, 220)}
    other_texts = {
        300: prose(300).upper(),
        301: f"{prose(301)}\n{FOOTER_TEMPLATE.format(2024)}",
        302: f"{prose(302)}\n{FOOTER_TEMPLATE.format(2025)}",
        303: CLEAN_TEXTS[100],
        304: CLEAN_TEXTS[101].replace("\n", " ") + " finis",
    }
    documents_df = create_documents_df(
        spark,
        [*(CLEAN_TEXTS | toxic_texts | other_texts).items(), *edge_case_rows()],
        "score",
        "kept",
        "row",
        "ids",
    )
    documents_df.withColumn("n_chars", length("text").cast("bigint")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = pa.Table.from_pylist(
        [
            {"doc_id": n, "toxic": int(n in toxic_texts)}
            for n in CLEAN_TEXTS | toxic_texts
        ]
    )
    pq.write_table(labels, tmp_path / "labels.parquet")
    return str(tmp_path)


def test_each_stage_produces_expected_output(
    spark, folder, byte_tokenizer, monkeypatch
):
    stage_inputs = []

    def spy_on_stage(stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append((docs.dtypes, docs.collect()))
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    chunks = corpus_pipeline.run(spark, folder).collect()

    assert all(dtypes == stage_inputs[0][0] for dtypes, _ in stage_inputs)
    doc_ids_by_stage = [{row.doc_id for row in rows} for _, rows in stage_inputs]
    dropped_ids = [
        before - after for before, after in zip(doc_ids_by_stage, doc_ids_by_stage[1:])
    ]
    assert dropped_ids == [{*range(200, 220)}, {300, *range(10)}, {303}, {304}]
    final_rows = stage_inputs[-1][1]
    assert all(
        row.n_chars == len(row.text) and row.score == row.kept == row.row == "mine"
        for row in final_rows
    )
    texts = {row.doc_id: row.text for row in final_rows}
    assert (
        texts.items() >= CLEAN_TEXTS.items()
        and texts[301].endswith("2024")
        and texts[302] == prose(302)
    )
    assert sum(row.doc_id == 41 for row in final_rows) == 1

    assert {row.doc_id for row in chunks} == doc_ids_by_stage[-1]
    longest_doc_chunks = sorted(
        (row.piece, row.ids) for row in chunks if row.doc_id == 1 << 62
    )
    token_ids = np.frombuffer(
        b"".join(id_bytes for _, id_bytes in longest_doc_chunks), "<u4"
    ).tolist()
    assert byte_tokenizer.decode(token_ids[:-1]) == texts[1 << 62]


@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_empty_input_and_null_rows(spark, folder, name, stage):
    documents_df = spark.read.parquet(f"{folder}/documents.parquet")
    assert stage(spark, documents_df.limit(0), folder).collect() == []
    null_row_df = documents_df.limit(1).select(
        *(lit(None).cast(dtype).alias(column) for column, dtype in documents_df.dtypes)
    )
    assert len(stage(spark, null_row_df, folder).collect()) == (
        0 if name == "quality_rules" else 1
    )


def test_main_writes_sequences_despite_executor_loss(spark, folder, monkeypatch):
    spark_env = spark._jsc.sc().env()
    original_write_and_read = staging._write_and_read

    def write_and_drop_shuffle_outputs(df, path):
        staged_df = original_write_and_read(df, path)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return staged_df

    monkeypatch.setattr(staging, "_write_and_read", write_and_drop_shuffle_outputs)
    corpus_pipeline.main([folder, f"{folder}/sequences"])
    sequences = spark.read.parquet(f"{folder}/sequences").collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {
        *CLEAN_TEXTS,
        301,
        302,
        1 << 62,
        -5,
        None,
        40,
        41,
    }
    assert max(len(row.ids) for row in sequences) == 4 * 2048
