"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function ``(spark, docs, sf_dir)``. Its output is written to Parquet and read back as the
next stage's ``docs``. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from textlens.llm import line_dedup, minhash, packing, quality
from textlens.llm.columns import WORD_PATTERN, unpack_row, pack_row
from textlens.llm.queries import training_labels, build_training_chunks
from textlens.llm.staging import materialize, workspace
from textlens.llm.toxicity import ToxicityModel
from textlens.session import session_builder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null and empty texts are kept, long texts are scored without truncation, and a score equal to the threshold
    counts as toxic. Duplicate rows and null ids get no special handling. Other columns pass through, and empty
    input produces empty output.
    """
    model = ToxicityModel.fit(docs, training_labels(spark, sf_dir))
    return (
        model.score(docs.select(pack_row(), "text"))
        .filter(col("predicted") == 0)
        .select("row.*")
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any text quality rule.

    Null and empty texts are dropped as too short, and long texts are evaluated without truncation. Duplicate rows
    and null ids get no special handling. Other columns pass through, and empty input produces empty output.
    """
    return (
        quality.apply_quality_rules(docs.select(pack_row(), "text"))
        .filter("kept")
        .select("row.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, update ``n_chars``, and drop documents that deduplication leaves without any words.

    Null and empty texts are kept, and long texts are compared without truncation. A duplicated line is kept in the
    document with the lowest id (nulls first), and rows with the same id and text get the same result. Other columns
    pass through, and empty input produces empty output.
    """
    row_without_text = pack_row().withField("text", lit("")).alias("row")
    deduped_df = line_dedup.dedup_lines(docs.select(row_without_text, "doc_id", "text"))
    is_emptied = (col("n_exact_repeats") + col("n_near_repeats") > 0) & ~col(
        "text"
    ).rlike(WORD_PATTERN)
    result_df = unpack_row(deduped_df.filter(~is_emptied), text=col("text"))
    return (
        result_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else result_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates (80% overlap of 5-word shingles).

    Null and blank texts are never clustered, and long texts are processed without truncation. Duplicate rows are
    kept once, and null ids sort last within a cluster. Other columns pass through, and empty input produces empty
    output.
    """
    return minhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids (little-endian 32-bit) and position in a sequence.

    A null or empty text yields one chunk containing only the EOS token, and a long text is split into multiple
    chunks. Duplicate rows and rows with a null id are each packed. Other columns are dropped, and empty input
    produces empty output.
    """
    return packing.pack_chunks(build_training_chunks(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to the documents in ``sf_dir``. See each stage's operator for edge-case handling."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *cleaning_stages, (final_stage_name, final_stage) = STAGES
    with workspace(spark, "corpus") as write_and_read:
        for _, stage in cleaning_stages:
            docs = write_and_read(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_stage_name)


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean, de-duplicate, tokenize and pack a corpus."
    )
    parser.add_argument(
        "tables", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the training sequences")
    args = parser.parse_args(arguments)
    spark = session_builder("corpus pipeline").getOrCreate()
    packing.assemble_sequences(run(spark, args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
