"""Shared tokenizer and table fixtures for the corpus tests."""

import os

import duckdb
import pytest

from tenorlake.llm.encoders import BYTE_BPE_FILE, load_encoder
from tests.support import session_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions, as task overhead dominates with tiny tables and many stages."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def byte_encoder():
    return load_encoder(BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def corpus_dir(sample):
    return sample.path


@pytest.fixture(scope="session")
def corpus_sql(corpus_dir):
    """Return a function that runs a DuckDB query against the sample corpus."""
    conn = duckdb.connect()
    for name in ("documents", "labels", "conversations"):
        conn.sql(
            f"CREATE VIEW {name} AS FROM '{os.path.join(corpus_dir, name)}.parquet'"
        )
    return lambda query: conn.sql(query).to_arrow_table().to_pylist()
