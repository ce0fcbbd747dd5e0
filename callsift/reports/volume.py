"""Call volume reports for staffing and training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.scores import POLARITY_CUTOFF, polarity
from callsift.functions.text import normalize_key
from callsift.operators.dialogue import count_customer_questions
from callsift.operators.ranking import top_k_per_group
from callsift.reports.sentiment import LABEL_COLUMNS

# A HyperLogLog sketch with 2**14 registers has a standard error below one percent.
SKETCH_BITS = 14


def share_of_calls(*partition_cols: str) -> Column:
    """Return an aggregated row's ``n_calls`` as a share of the overall or per-group total."""
    return F.col("n_calls") / F.sum("n_calls").over(Window.partitionBy(*partition_cols))


def count_calls(calls: DataFrame, *keys: Column | str) -> DataFrame:
    return calls.groupBy(*keys).agg(F.count("*").alias("n_calls"))


def by_topic(calls: DataFrame) -> DataFrame:
    """Return each topic's call count, share of all calls and peak day."""
    peak_day = F.min(
        F.when(
            F.col("date_created").isNotNull(),
            F.struct(-F.col("n_calls"), "date_created"),
        )
    )
    topics_df = (
        count_calls(calls, "primary_topic", "date_created")
        .groupBy("primary_topic")
        .agg(F.sum("n_calls").alias("n_calls"), peak_day.alias("peak"))
    )
    return topics_df.select(
        "primary_topic",
        "n_calls",
        share_of_calls().alias("share"),
        F.col("peak.date_created").alias("peak_date"),
        (-F.col("peak.col1")).alias("peak_calls"),
    )


def by_polarity(calls: DataFrame, cutoff: float = POLARITY_CUTOFF) -> DataFrame:
    """Return the count and share of Positive, Negative and Neutral calls."""
    counts_df = count_calls(calls, polarity(cutoff=cutoff).alias("sentiment_type"))
    return counts_df.withColumn("share", share_of_calls())


def top_topics_by_language(calls: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequent topics in each detected language."""
    classified_df = calls.filter(F.col("primary_topic").isNotNull())
    counts_df = count_calls(classified_df, "original_language", "primary_topic")
    top_k_df = top_k_per_group(
        counts_df, ["original_language"], [F.desc("n_calls"), "primary_topic"], k
    )
    return top_k_df.select("original_language", "rank", "primary_topic", "n_calls")


def confusion_points(calls: DataFrame) -> DataFrame:
    """Measure how often customers ask questions, per subtopic."""
    questions_df = calls.withColumn(
        "questions", F.coalesce(count_customer_questions(), F.lit(0))
    )
    subtopics_df = questions_df.groupBy(*LABEL_COLUMNS).agg(
        F.count("*").alias("n_calls"),
        F.sum("questions").alias("n_questions"),
        F.count_if(F.col("questions") > 0).alias("n_confused"),
    )
    return subtopics_df.withColumn(
        "confused_share", F.col("n_confused") / F.col("n_calls")
    )


def topic_reach(calls: DataFrame) -> DataFrame:
    """Estimate the number of distinct (product, country) pairs per topic, monthly and overall."""
    product = normalize_key("product")
    country = normalize_key("country")
    market_hash = F.when(
        product.isNotNull() & country.isNotNull(), F.xxhash64(product, country)
    )
    markets_df = calls.select(
        "primary_topic",
        F.trunc("date_created", "month").alias("month_start"),
        market_hash.alias("market"),
    )
    grouping_sets = [["primary_topic", "month_start"], ["primary_topic"]]
    report_df = markets_df.groupingSets(
        grouping_sets, "primary_topic", "month_start"
    ).agg(
        F.when(F.grouping("month_start") == 1, "all").otherwise("month").alias("scope"),
        F.count("*").alias("n_calls"),
        F.hll_sketch_estimate(F.hll_sketch_agg("market", SKETCH_BITS)).alias(
            "approx_markets"
        ),
    )
    return report_df.select(
        "scope", "primary_topic", "month_start", "n_calls", "approx_markets"
    )
