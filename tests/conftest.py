import os
from pathlib import Path

import pytest
from pyspark import cloudpickle

import tests
from callsift.plans.enrichment import Enricher
from callsift.session import build_session
from callsift.sources.catalog import Database
from callsift.sources.dataset import Dataset
from tests import samples
from tests.support import to_arrow, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    cloudpickle.register_pickle_by_value(tests)
    session = build_session(
        # Retry failed tasks once, since a cluster would also retry them.
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def frame(spark):
    """Return a DataFrame factory taking a DDL schema and rows (tuples or partial dicts)."""
    return lambda schema, rows: spark.createDataFrame(to_arrow(schema, rows))


@pytest.fixture
def database(spark):
    return Database.temporary(spark)


@pytest.fixture(scope="session")
def word_lists(spark, tmp_path_factory):
    """Return a dataset with small word lists, for tests with hand-computed expected values."""
    return Dataset(
        spark, write_dataset(tmp_path_factory.mktemp("words"), samples.WORD_LISTS)
    )


@pytest.fixture(scope="session")
def enrich(word_lists):
    return Enricher.from_dataset(word_lists)


@pytest.fixture(scope="session")
def awkward_folder(spark, data_root, tmp_path_factory):
    """Return a copy of the smallest test dataset with edge-case rows added to each table."""
    data_dir = tmp_path_factory.mktemp("awkward")
    return write_dataset(data_dir, samples.EDGE_CASE_ROWS, base=data_root / "sf0.001")
