"""Shared pytest fixtures for the Spark session and sample tables."""

from __future__ import annotations

import functools
import os
from pathlib import Path

import duckdb
import pytest

from tests import odd_tables
from tests.brute_force import ExpectedResults
from textlens import runtime
from textlens.queries.warehouse import QueryContext
from textlens.session import session_builder
from textlens.sources.tables import SCHEMAS

# Expensive inputs that depend only on the data folder. Each is built once and reused across queries.
SHARED_INPUTS = (
    "analyzer",
    "vocabulary",
    "matrix",
    "concept_model",
    "saved_concept_model",
    "keyword_index",
    "segmenter",
    "review_features",
    "review_statistics",
    "rating_model",
    "saved_rating_model",
    "dump_files",
    "review_files",
    "stop_word_file",
)


class CollectedRows(list):
    """A DataFrame's rows collected as tuples, along with its ``dtypes``."""

    def __init__(self, df):
        super().__init__(zip(*(column.to_pylist() for column in df.toArrow().columns)))
        self.dtypes = df.dtypes


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the queries on this folder instead of the sample with odd rows added",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        # Use a time zone far from UTC so that time-zone-dependent results fail the tests.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config(runtime.CHECKPOINT_SETTING, str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def nothing_is_broadcast(spark):
    """Disable broadcasting so every operator uses its fallback path for large lookup tables."""
    settings = {
        runtime.BROADCAST_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_route(request):
    if request.param == "shuffled":
        request.getfixturevalue("nothing_is_broadcast")


@pytest.fixture(scope="session")
def sample_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(request, sample_data, tmp_path_factory) -> str:
    return request.config.getoption("--tables", None) or odd_tables.build(
        sample_data / "sf0.001", tmp_path_factory.mktemp("tables")
    )


@pytest.fixture(scope="session")
def expected(tables) -> ExpectedResults:
    return ExpectedResults(tables)


@pytest.fixture(scope="session")
def run(spark, tables):
    """Provide ``run(query)``, which returns the query's rows as tuples. Results are cached per query and folder."""
    get_context = functools.cache(lambda folder: QueryContext(spark, folder))

    def make_shared_property(build):
        cached_build = functools.cache(lambda folder: build(get_context(folder)))
        return property(lambda context: cached_build(context.folder))

    @functools.cache
    def run_query(query, folder=tables):
        return CollectedRows(query(spark, str(folder)))

    with pytest.MonkeyPatch.context() as patch:
        for name in SHARED_INPUTS:
            patch.setattr(
                QueryContext,
                name,
                make_shared_property(getattr(QueryContext, name).func),
            )
        yield run_query


@pytest.fixture(scope="session")
def sql(tables):
    """Provide ``sql(query)``, which runs a DuckDB query on the same tables and returns its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{tables}/{name}.parquet')"
            )
        yield lambda query: connection.execute(query).fetchall()
