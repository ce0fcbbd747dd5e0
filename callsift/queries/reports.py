"""Reports on sentiment, volume and trends."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from callsift.operators.sampling import SAMPLE_PERCENT, sample_calls
from callsift.plans.enrichment import Enricher
from callsift.queries.inputs import (
    get_classified_calls,
    get_enriched_calls,
    get_scored_calls,
)
from callsift.reports import sentiment, trends, volume
from callsift.sources.dataset import Dataset


def sentiment_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute average sentiment per topic, in descending order."""
    return sentiment.rank_by_sentiment(
        get_enriched_calls(spark, folder), "primary_topic"
    )


def sentiment_by_subtopic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute average sentiment per topic and subtopic pair, in descending order."""
    return sentiment.rank_by_sentiment(
        get_enriched_calls(spark, folder), *sentiment.LABEL_COLUMNS
    )


def sentiment_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Compute average sentiment per detected language, to identify localisation gaps."""
    return sentiment.aggregate_sentiment(
        get_scored_calls(spark, folder), "original_language"
    )


def sentiment_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sentiment by country, by product, and by both."""
    return sentiment.by_segment(get_scored_calls(spark, folder))


def sentiment_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank subtopics by their impact on overall sentiment, accounting for volume and score."""
    return sentiment.impact_of_subtopics(get_enriched_calls(spark, folder))


def worst_calls_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most negative calls per product for manual review."""
    data = Dataset(spark, folder)
    enrich = Enricher.from_dataset(data)
    # Defer classification until after the top-k filter, since only those calls need a topic.
    worst_calls = sentiment.worst_calls(replace(enrich, classifier=None)(data.calls()))
    output_columns = (
        "interaction_id",
        "sentiment",
        *sentiment.LABEL_COLUMNS,
        "translated_transcript",
    )
    return enrich.classifier(worst_calls).select("product", "rank", *output_columns)


def approx_sentiment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate sentiment quantiles per product."""
    return sentiment.quantiles_by_product(get_scored_calls(spark, folder))


def estimate_sentiment_from_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate sentiment per topic, with standard errors, by enriching only a sample."""
    data = Dataset(spark, folder)
    sample = Enricher.from_dataset(data)(sample_calls(data.calls()))
    return sentiment.estimate_by_topic(sample, SAMPLE_PERCENT)


def volume_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Count calls per topic, with each topic's share and peak day."""
    return volume.by_topic(get_classified_calls(spark, folder))


def volume_by_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Count calls by polarity: Positive, Negative or Neutral."""
    return volume.by_polarity(get_scored_calls(spark, folder))


def top_topics_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most frequent topics per detected language."""
    return volume.top_topics_by_language(get_classified_calls(spark, folder))


def confusion_points(spark: SparkSession, folder: str) -> DataFrame:
    """Find the subtopics in which customers ask questions most often."""
    return volume.confusion_points(get_classified_calls(spark, folder))


def approx_topic_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct product markets per topic, by month and overall."""
    return volume.topic_reach(get_classified_calls(spark, folder))


def sentiment_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate overall sentiment by day, week and month."""
    return trends.sentiment_over_time(get_scored_calls(spark, folder))


def topic_sentiment_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly sentiment for each topic and each of its subtopics."""
    return trends.topic_sentiment_over_time(get_enriched_calls(spark, folder))


def rolling_product_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's daily sentiment over a trailing 28-day window."""
    return trends.rolling_product_sentiment(get_scored_calls(spark, folder))


def emerging_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly volume per topic, flagging weeks in which it has at least doubled."""
    return trends.emerging_topics(get_classified_calls(spark, folder))


def defect_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect products whose damage reports spike within a week across several countries."""
    return trends.detect_defect_spikes(Dataset(spark, folder).table("call_transcripts"))


def service_change_impact(
    spark: SparkSession, folder: str, change_date: dt.date = dt.date(2025, 1, 1)
) -> DataFrame:
    """Compare topic volume and sentiment in the four weeks before and after a service change."""
    return trends.compute_change_impact(get_enriched_calls(spark, folder), change_date)
