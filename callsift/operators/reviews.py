"""Human review labels. If a call has several reviews, the latest valid one is used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.operators.ranking import get_latest_records


def get_reviewed_topics(reviews: DataFrame) -> DataFrame:
    """Return ``(interaction_id, reviewed_topic, reviewed_subtopic)`` with labels unnormalized."""
    return _get_latest_reviews(reviews, F.col("topic").isNotNull()).select(
        "interaction_id",
        F.col("topic").alias("reviewed_topic"),
        F.col("subtopic").alias("reviewed_subtopic"),
    )


def get_reviewed_sentiments(reviews: DataFrame) -> DataFrame:
    """Return ``(interaction_id, reviewed_sentiment)``, rescaling ratings from [1, 5] to [-1, 1]."""
    return _get_latest_reviews(reviews, F.col("rating").between(1, 5)).select(
        "interaction_id", ((F.col("rating") - 3) / 2).alias("reviewed_sentiment")
    )


def get_reference_translations(reviews: DataFrame) -> DataFrame:
    """Return each call's latest human translation as ``(interaction_id, english_text)``."""
    translated = _get_latest_reviews(reviews, F.col("english_text").isNotNull())
    return translated.select("interaction_id", "english_text")


def _get_latest_reviews(reviews: DataFrame, is_valid: Column) -> DataFrame:
    return get_latest_records(reviews.filter(is_valid), ["interaction_id"], "review_id")
