"""Test that reports on a stored table match the queries that recompute the enrichment."""

import pytest

from callsift.plans.enrichment import PROCESSED_TABLE, Enricher, store_enriched
from callsift.queries.definitions import SqlDefinitions
from callsift.reports.stored import REPORTS, processed_calls
from callsift.sources.catalog import Database
from callsift.sources.dataset import Dataset
from tests.support import get_physical_plan

DEFINITIONS = SqlDefinitions()


@pytest.fixture(scope="module")
def stored(spark, awkward_folder):
    data = Dataset(spark, awkward_folder)
    database = Database.temporary(spark)
    store_enriched(data.calls(), Enricher.from_dataset(data), database)
    return processed_calls(database, [PROCESSED_TABLE])


def test_sentiment_report_prunes_transcript_columns(stored):
    plan = get_physical_plan(REPORTS["sentiment_by_topic"](stored))
    assert "ReadSchema: struct<sentiment:double,primary_topic:string>" in plan
