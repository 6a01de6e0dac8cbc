"""Predefined training-data jobs over a folder of Parquet tables, each called as ``query(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    when,
)

from textlens.functions import vectors
from textlens.llm import (
    alignment,
    line_dedup,
    minhash,
    packing,
    quality,
    sharding,
    token_files,
    url_filter,
    whitening,
)
from textlens.llm.byte_bpe import ByteLevelCodec
from textlens.llm.language_id import LanguageModel
from textlens.llm.tokenizing import IdFormat, load_tokenizer, tokenizer_file
from textlens.llm.toxicity import ToxicityModel
from textlens.runtime import make_scratch_folder
from textlens.sources.tables import read_table

# Crawl policy rules as (verdict, host, path) tuples.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def tokenize_to_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as binary token files, then read them back and summarize each document."""
    output_dir = make_scratch_folder(spark, "token-files")
    tokenizer = load_tokenizer(spark, tokenizer_file("word_bpe_49k.json"))
    token_files.write_token_files(
        read_table(spark, folder, "documents"), output_dir, tokenizer, end_id=2
    )
    n_tokens = (octet_length("ids") / 4).cast("bigint").alias("n_tokens")
    reloaded = token_files.read_token_files(spark, output_dir, IdFormat.BYTES)
    return reloaded.select("doc_id", "start", n_tokens, crc32("ids").alias("ids_crc32"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Apply :data:`URL_RULES` to each crawled page's URL. Pages that match no rule are allowed."""
    pages = spark.read.schema("page_id bigint, url string").parquet(
        f"{folder}/pages.parquet"
    )
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_filter.apply_url_rules(pages, rules).drop("url")


def is_held_out() -> Column:
    """Return whether a document is in the held-out test split, about one third of the corpus."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the toxicity labels for the training split."""
    return (
        spark.read.parquet(f"{folder}/labels.parquet")
        .select("doc_id", "toxic")
        .filter(~is_held_out())
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a toxicity model trained without the held-out labels."""
    documents = read_table(spark, folder, "documents")
    model = ToxicityModel.fit(documents, training_labels(spark, folder))
    return model.score(documents).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip each document through the multilingual byte-level codec, returning checksums and span counts."""
    codec = ByteLevelCodec.from_rank_file(
        spark, tokenizer_file("byte_bpe_multi_50k.tiktoken")
    )
    encoded = read_table(spark, folder, "documents").select(
        "doc_id", codec.round_trip("text").alias("trip")
    )
    return encoded.select("doc_id", "trip.*").select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "n_chars",
        "n_split_tokens",
    )


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents connected, directly or transitively, by a word-bigram Jaccard similarity of at least 0.8."""
    documents = read_table(spark, folder, "documents")
    return minhash.near_duplicate_groups(documents, minhash.MinHash(shingle_words=2))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, co-locating duplicates and versions of a text.

    Shards are assigned by size rather than by key, so ``grown_shard`` (the assignment after adding a shard)
    is undefined and always null.
    """
    documents = read_table(spark, folder, "documents")
    sharded = sharding.assign_shards(
        documents, sharding.link_by_longest_line(documents), shards=8
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def build_training_chunks(documents: DataFrame) -> DataFrame:
    """Split documents into chunks of at most 2,048 byte-level tokens, with binary token ids and a checksum."""
    tokenizer = load_tokenizer(
        documents.sparkSession, tokenizer_file("byte_bpe_50k.json")
    )
    chunks = packing.chunk_documents(
        documents, tokenizer, end_id=0, ids_as=IdFormat.BYTES
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document chunk to a training sequence and offset."""
    return packing.pack_chunks(
        build_training_chunks(read_table(spark, folder, "documents")).drop("ids")
    )


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality counts, whether it fails a base rule, and whether it passes all prose rules."""
    evaluated = quality.apply_quality_rules(read_table(spark, folder, "documents"))
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in quality.BASE_RULES])
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", "failed_rules"
    )


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and report the number removed per document."""
    return line_dedup.dedup_lines(read_table(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    documents = spark.read.schema("doc_id bigint, text string, lang string").parquet(
        f"{folder}/documents.parquet"
    )
    predictions = LanguageModel.fit(documents.filter(~is_held_out())).predict(documents)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "family"
    )


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten each valid embedding, returning one row for each of its 16 components.

    ``deviation`` is null if it overflows 64 bits.
    """
    embeddings = whitening.quantize_embeddings(
        spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    )
    model = whitening.Whitening.fit(embeddings)
    exploded = model.transform(embeddings).select(
        "vec_id", "deviation", posexplode("whitened").alias("axis", "entry")
    )
    return exploded.select(
        "vec_id",
        (col("axis") + 1).alias("component"),
        lit(model.n).cast("bigint").alias("n"),
        col("deviation").try_cast("bigint").alias("deviation"),
        col("entry").alias("whitened"),
        get(vectors.vector_literal(model.explained), "axis").alias("explained"),
        lit(model.identity_error).alias("identity_error"),
    )


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by frequency."""
    tokenizer_paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file(
        "piece_bpe_32k.model"
    )
    count_cols = ("n_a", "n_b", "n_groups", "n_links")
    pair_cols = ("pairs", "pair_links")
    aligner = alignment.TokenAligner.from_files(spark, *tokenizer_paths)
    aligned = aligner.align(
        read_table(spark, folder, "documents"), [*count_cols, *pair_cols, "groups"]
    )
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    scored = alignment.score_links(
        aligned.select("doc_id", *count_cols, *pair_cols, digest)
    )
    return scored.select("doc_id", *count_cols, "n_best", "count_sum", "groups_sha256")
