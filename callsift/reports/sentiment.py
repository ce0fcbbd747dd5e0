"""Customer sentiment reports by topic, language, country and product.

Every report aggregates the calls first. Window functions run only on the aggregated rows, whose
count depends on the number of labels and dates rather than on call volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.scores import (
    is_negative,
    mean_of_scaled_scores,
    mean_score,
    to_scaled_score,
    to_wide_decimal,
)
from callsift.functions.text import normalize_key
from callsift.operators.ranking import top_k_per_group

LABEL_COLUMNS = ("primary_topic", "secondary_topic")

# Accuracy for percentile_approx: the maximum relative rank error is 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def aggregate_sentiment(calls: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_calls`` and two-decimal ``avg_sentiment_score`` per group, keeping null keys."""
    return calls.groupBy(*keys).agg(
        F.count("*").alias("n_calls"), mean_score().alias("avg_sentiment_score")
    )


def rank_by_sentiment(calls: DataFrame, *keys: str) -> DataFrame:
    """Return each group's ``avg_sentiment_score`` in descending order, with nulls first."""
    report = aggregate_sentiment(calls, *keys).select("avg_sentiment_score", *keys)
    return report.orderBy(F.desc_nulls_first("avg_sentiment_score"), *keys)


def rollup_by_topic_and_subtopic(
    calls: DataFrame, *keys: str, **counts: Column
) -> DataFrame:
    """Compute :func:`aggregate_sentiment` and any ``counts`` per taxonomy ``level`` in one pass."""
    grouping_sets = [[*keys, "primary_topic"], [*keys, *LABEL_COLUMNS]]
    level = F.when(F.grouping("secondary_topic") == 1, "topic").otherwise("subtopic")
    report = calls.groupingSets(grouping_sets, *keys, *LABEL_COLUMNS).agg(
        level.alias("level"),
        *(count.alias(name) for name, count in counts.items()),
        F.count("*").alias("n_calls"),
        mean_score().alias("avg_sentiment_score"),
    )
    return report.select(
        "level", *keys, *LABEL_COLUMNS, "n_calls", *counts, "avg_sentiment_score"
    )


def by_segment(calls: DataFrame) -> DataFrame:
    """Aggregate sentiment per country, per product, and per product within each country."""
    normalized_calls = calls.withColumns(
        {name: normalize_key(name) for name in ("country", "product")}
    )
    grouping_sets = [["country"], ["product"], ["country", "product"]]
    segment = (
        F.when(F.grouping("product") == 1, "country")
        .when(F.grouping("country") == 1, "product")
        .otherwise("both")
    )
    report = normalized_calls.groupingSets(grouping_sets, "country", "product").agg(
        segment.alias("segment"),
        F.count("*").alias("n_calls"),
        F.count_if(is_negative()).alias("n_negative"),
        mean_score().alias("avg_sentiment_score"),
    )
    return report.select(
        "segment", "country", "product", "n_calls", "n_negative", "avg_sentiment_score"
    )


def impact_of_subtopics(calls: DataFrame) -> DataFrame:
    """Rank subtopics by ascending impact: the overall mean minus the mean without the subtopic."""
    subtopic_stats = calls.groupBy(*LABEL_COLUMNS).agg(
        F.count("*").alias("n_calls"),
        F.count("sentiment").alias("n_scored"),
        F.coalesce(F.sum(to_scaled_score()), F.lit(0)).alias("units"),
    )
    n = to_wide_decimal(F.col("n_scored"))
    score_sum = to_wide_decimal(F.col("units"))
    total_n, total_score_sum = (
        F.sum(value).over(Window.partitionBy()) for value in (n, score_sum)
    )
    impact = mean_of_scaled_scores(
        score_sum * total_n - total_score_sum * n, total_n * (total_n - n), 6
    )
    rank = F.row_number().over(Window.orderBy("impact", *LABEL_COLUMNS))
    return subtopic_stats.select(
        *LABEL_COLUMNS, "n_calls", impact.alias("impact")
    ).withColumn("rank", rank)


def worst_calls(calls: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most negative calls per product, with all input columns and a ``rank``."""
    negative_calls = calls.filter(is_negative()).withColumn(
        "product", normalize_key("product")
    )
    return top_k_per_group(
        negative_calls, ["product"], ["sentiment", "interaction_id"], k
    )


def quantiles_by_product(calls: DataFrame) -> DataFrame:
    """Approximate each product's 10th, 50th and 90th score percentiles using mergeable sketches."""
    percentiles = F.percentile_approx("sentiment", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    return calls.groupBy(normalize_key("product").alias("product")).agg(
        F.count("*").alias("n_calls"),
        *(percentiles[i].alias(name) for i, name in enumerate(("p10", "p50", "p90"))),
    )


def estimate_by_topic(sample: DataFrame, sample_percent: int) -> DataFrame:
    """Estimate volume and sentiment per topic from an enriched ``sample_percent`` percent sample."""
    return sample.groupBy("primary_topic").agg(
        F.count("*").alias("n_sampled"),
        (F.count("*") / (sample_percent / 100)).alias("est_calls"),
        F.avg("sentiment").alias("est_sentiment"),
        F.try_divide(F.stddev_samp("sentiment"), F.sqrt(F.count("sentiment"))).alias(
            "std_error"
        ),
    )
