import pyarrow.parquet as pq
import pytest

from tests.llm.support import write_corpus


@pytest.fixture(scope="session")
def corpus(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_rows(corpus):
    """Return a function that reads a table from ``corpus`` as a list of dicts."""
    return lambda name: pq.read_table(f"{corpus}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
