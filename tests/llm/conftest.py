import base64
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
import tiktoken

from cohortflow.llm.queries import BYTE_RANKS
from cohortflow.llm.vocabulary import tokenizer_file
from tests.llm.texts import SPLIT_PATTERN


@pytest.fixture
def documents(spark):
    """Return a factory that builds a documents DataFrame from (doc_id, text) pairs."""

    def build(rows, partitions=2):
        return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
            partitions
        )

    return build


@pytest.fixture
def tiny_batches(settings):
    """Reduce the Arrow batch size so that groups and shards span batch boundaries."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})


@pytest.fixture(scope="session")
def corpus(data_dir):
    """Return the sample document texts keyed by `doc_id`."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def corpus_views(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


@pytest.fixture(scope="session")
def ranks_path():
    return tokenizer_file(BYTE_RANKS)


@pytest.fixture(scope="session")
def library_encoding(ranks_path):
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
