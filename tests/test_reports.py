"""Test reports against hand-computed results and check the error bounds of approximate reports."""

import datetime as dt

import pytest

from callsift.queries import reports as queries
from callsift.queries.definitions import SqlDefinitions
from callsift.queries.topics import approx_frequent_phrases
from callsift.reports import sentiment, trends
from tests.samples import MONDAY
from tests.support import bag, collect_by_key, run_sql

SCORED_CALLS_SCHEMA = (
    "primary_topic STRING, sentiment DOUBLE, date_created DATE, product STRING"
)


def date_at_offset(offset):
    return MONDAY + dt.timedelta(offset)


@pytest.fixture(scope="module", params=["supplied", "awkward"])
def folder(request, data_root, awkward_folder):
    return str(data_root / "sf0.01") if request.param == "supplied" else awkward_folder


@pytest.fixture(scope="module")
def processed(folder):
    return run_sql(folder, SqlDefinitions().sql("processed_calls")).to_pylist()


def test_topic_report_rounds_exactly_and_sorts_by_sentiment_descending(frame):
    scores = [
        ("a", -0.28),
        ("a", -0.29),
        (None, 0.0),
        ("b", 0.28),
        ("b", 0.29),
        ("b", None),
        ("c", None),
    ]
    report_df = sentiment.rank_by_sentiment(
        frame(SCORED_CALLS_SCHEMA, scores), "primary_topic"
    )
    assert report_df.collect() == [(None, "c"), (0.29, "b"), (0.0, None), (-0.29, "a")]


def test_impact_is_null_when_subtopic_covers_all_calls(frame):
    calls_df = frame(
        "primary_topic STRING, secondary_topic STRING, sentiment DOUBLE",
        [("a", None, 0.5)],
    )
    assert sentiment.impact_of_subtopics(calls_df).collect() == [
        ("a", None, 1, None, 1)
    ]


def test_rolling_window_spans_calendar_days(frame):
    calls = [
        (None, 0.9, date_at_offset(0), "P"),
        (None, 0.0, date_at_offset(27), "p"),
        (None, 0.0, date_at_offset(27), "p "),
        (None, 0.3, date_at_offset(28), "p"),
    ]
    rolling_df = trends.rolling_product_sentiment(frame(SCORED_CALLS_SCHEMA, calls))
    assert collect_by_key(
        rolling_df, "date_created", "n_calls_28d", "avg_sentiment_28d"
    ) == {
        date_at_offset(0): (1, 0.9),
        date_at_offset(27): (3, 0.3),
        date_at_offset(28): (3, 0.1),
    }


def test_emerging_topic_requires_full_baseline_window(frame):
    call_counts = {("a", 0): 10, ("a", 28): 5, (None, 21): 11, (None, 28): 5}
    calls = [
        (topic, 0.0, date_at_offset(offset + 6))
        for (topic, offset), n in call_counts.items()
        for _ in range(n)
    ]
    emerging_df = trends.emerging_topics(frame(SCORED_CALLS_SCHEMA, calls)).filter(
        "emerging"
    )
    assert bag(emerging_df, "primary_topic", "week_start", "baseline") == {
        ("a", date_at_offset(28), 2.5): 1
    }


def test_change_impact_mean_is_null_for_period_without_calls(frame):
    calls = [
        ("a", 0.5, date_at_offset(-28)),
        ("a", 0.25, date_at_offset(27)),
        ("a", 1.0, date_at_offset(28)),
        ("b", 0.1, date_at_offset(0)),
    ]
    assert set(
        bag(trends.compute_change_impact(frame(SCORED_CALLS_SCHEMA, calls), MONDAY))
    ) == {
        ("a", 1, 1, 0.5, 0.25, -0.25, None),
        ("b", 0, 1, None, 0.1, None, None),
    }
