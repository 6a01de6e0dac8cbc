"""Fixed schemas and a reader for the Parquet tables used by the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "corpus_docs": "doc_id bigint, title string, text string, added_at timestamp",
    "doc_topics": "doc_id bigint, topic string, labelled_at timestamp",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "han_words": "word string",
    "lemma_forms": "form string, lemma string, word_class string, freq bigint",
    "page_edits": "edit_id bigint, received_at timestamp, page_xml string",
    "review_lines": "line_id bigint, film_id bigint, received_at timestamp, line string",
    "saved_probes": "probe_id bigint, kind string, phrase string, terms array<string>",
    "search_log": (
        "request_id bigint, asked_at timestamp, received_at timestamp, kind string, phrase string, terms array<string>"
    ),
    "stop_words": "word string",
    "token_tags": "doc_id bigint, sentence_no int, position int, token string, word_class string, lemma string",
    "unrated_reviews": "post_id bigint, film_id bigint, posted_at timestamp, received_at timestamp, text string",
    "wiki_dump": "chunk_id bigint, dump_file string, chunk_xml string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
