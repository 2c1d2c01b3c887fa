import duckdb
import pytest
from pyarrow import parquet


@pytest.fixture(scope="session")
def corpus(data_dir):
    """Return the rows of the ``documents`` table as a list of dicts."""
    return parquet.read_table(f"{data_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def corpus_duck(data_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        yield connection
