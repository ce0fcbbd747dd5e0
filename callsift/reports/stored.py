"""Reports over already processed calls, which avoid rerunning text analysis."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.reports import sentiment, trends, volume
from callsift.sources.catalog import Database

# Each report returns the same rows as the built-in query of the same name.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "sentiment_by_topic": lambda calls: sentiment.rank_by_sentiment(
        calls, "primary_topic"
    ),
    "sentiment_by_subtopic": lambda calls: sentiment.rank_by_sentiment(
        calls, *sentiment.LABEL_COLUMNS
    ),
    "sentiment_by_language": lambda calls: sentiment.aggregate_sentiment(
        calls, "original_language"
    ),
    "sentiment_by_segment": sentiment.by_segment,
    "sentiment_drivers": sentiment.impact_of_subtopics,
    "worst_calls_by_product": sentiment.worst_calls,
    "approx_sentiment_quantiles": sentiment.quantiles_by_product,
    "volume_by_topic": volume.by_topic,
    "volume_by_sentiment": volume.by_polarity,
    "top_topics_by_language": volume.top_topics_by_language,
    "confusion_points": volume.confusion_points,
    "approx_topic_reach": volume.topic_reach,
    "sentiment_over_time": trends.sentiment_over_time,
    "topic_sentiment_over_time": trends.topic_sentiment_over_time,
    "rolling_product_sentiment": trends.rolling_product_sentiment,
    "emerging_topics": trends.emerging_topics,
}

_REPORTED_COLUMNS = {
    "interaction_id": "bigint",
    "date_created": "date",
    "country": "string",
    "product": "string",
    "original_language": "string",
    "translated_transcript": "string",
    "sentiment": "double",
    "primary_topic": "string",
    "secondary_topic": "string",
}


def processed_calls(database: Database, tables: Sequence[str]) -> DataFrame:
    """Union batch and incremental tables under a common schema, filling missing columns with null.

    Rows are not deduplicated, so the tables should be disjoint, such as a backfill and the stream
    that follows it.
    """

    def align_schema(df: DataFrame) -> DataFrame:
        return df.select(
            *(
                (F.col(name) if name in df.columns else F.lit(None))
                .cast(data_type)
                .alias(name)
                for name, data_type in _REPORTED_COLUMNS.items()
            )
        )

    aligned_dfs = [align_schema(database.read(table)) for table in tables]
    return reduce(lambda acc, df: acc.union(df), aligned_dfs)
