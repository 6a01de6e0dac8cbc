from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


def _build_reference_tokenizer(path: Path) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="session")
def word_tokenizer(vocabularies) -> Tokenizer:
    return _build_reference_tokenizer(vocabularies / "word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_tokenizer(vocabularies) -> Tokenizer:
    return _build_reference_tokenizer(vocabularies / "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def corpus(request, sample_data) -> str:
    return request.config.getoption("--tables", None) or str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def corpus_texts(corpus) -> dict[int, str]:
    """Return ``{doc_id: text}`` sorted by ``doc_id``, with null texts replaced by empty strings."""
    table = pq.read_table(f"{corpus}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )


@pytest.fixture(scope="session")
def corpus_sql(corpus):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{corpus}/{name}.parquet')"
            )
        yield lambda query: connection.execute(query).fetchall()


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles keep multiple partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
