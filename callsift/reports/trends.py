"""Sentiment and volume trends. Calls are grouped by event date, even if they arrive late."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from callsift.functions.scores import (
    SCORE_PLACES,
    mean_of_scaled_scores,
    to_scaled_score,
    to_wide_decimal,
)
from callsift.functions.text import normalize_key
from callsift.reports.sentiment import rollup_by_topic_and_subtopic, aggregate_sentiment
from callsift.reports.volume import count_calls

BASELINE_WEEKS = 4


def period_start(grain: str) -> Column:
    """Truncate the call date to its day, week, month, quarter or year. Weeks start on Monday."""
    return F.col("date_created") if grain == "day" else F.trunc("date_created", grain)


def sentiment_over_time(
    calls: DataFrame, grains: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Aggregate overall sentiment per period, for several time grains in one pass."""
    periods = [
        F.struct(F.lit(grain).alias("grain"), period_start(grain).alias("period_start"))
        for grain in grains
    ]
    exploded_df = calls.select("sentiment", F.inline(F.array(*periods)))
    return aggregate_sentiment(exploded_df, "grain", "period_start")


def topic_sentiment_over_time(calls: DataFrame, grain: str = "week") -> DataFrame:
    """Aggregate sentiment per period for each topic and each of its subtopics."""
    period_col = f"{grain}_start"
    return rollup_by_topic_and_subtopic(
        calls.withColumn(period_col, period_start(grain)), period_col
    )


def rolling_product_sentiment(calls: DataFrame, days: int = 28) -> DataFrame:
    """Compute rolling call counts and mean sentiment per product over ``days`` calendar days."""
    normalized_df = calls.withColumn("product", normalize_key("product"))
    daily_df = (
        normalized_df.dropna(subset=["product", "date_created"])
        .groupBy("product", "date_created")
        .agg(
            F.count("*").alias("n_calls"),
            F.count("sentiment").alias("n_scored"),
            F.sum(to_scaled_score()).alias("units"),
        )
    )
    window = _trailing_days_window("product", "date_created", days - 1, 0)
    rolling_mean = mean_of_scaled_scores(
        F.sum("units").over(window), F.sum("n_scored").over(window)
    )
    return daily_df.select(
        "product",
        "date_created",
        "n_calls",
        F.sum("n_calls").over(window).alias(f"n_calls_{days}d"),
        rolling_mean.alias(f"avg_sentiment_{days}d"),
    )


def emerging_topics(
    calls: DataFrame, min_calls: int = 5, growth: float = 2.0
) -> DataFrame:
    """Count weekly calls per topic and flag weeks that reach ``growth`` times the baseline.

    Unclassified calls count as their own topic, because a new issue matches no label yet. The
    first weeks of the data have no baseline and are never flagged.
    """
    dated_df = calls.filter(F.col("date_created").isNotNull())
    weekly_df = count_calls(
        dated_df, "primary_topic", period_start("week").alias("week_start")
    )
    baseline = _sum_baseline_weeks("n_calls", "primary_topic") / BASELINE_WEEKS
    history_days = F.datediff(
        "week_start", F.min("week_start").over(Window.partitionBy())
    )
    threshold = F.greatest(F.lit(min_calls), F.col("baseline") * growth)
    is_emerging = (F.col("n_calls") >= threshold) & (history_days >= 7 * BASELINE_WEEKS)
    return weekly_df.withColumn("baseline", baseline).withColumn(
        "emerging", is_emerging
    )


def detect_defect_spikes(
    calls: DataFrame, min_reports: int = 3, min_countries: int = 2, growth: float = 2.0
) -> DataFrame:
    """Return the weeks in which a product's damage reports spike and span several countries."""
    group_keys = ["product", "week_start"]
    reports_df = calls.select(
        *(
            normalize_key(name).alias(name)
            for name in ("product", "country", "damage_type")
        ),
        period_start("week").alias("week_start"),
    ).dropna(subset=[*group_keys, "damage_type"])

    # Pre-aggregate by damage type and by country so a popular product does not skew one task.
    grouping_sets = [[*group_keys, "damage_type"], [*group_keys, "country"]]
    counts_df = reports_df.groupingSets(
        grouping_sets, *group_keys, "damage_type", "country"
    ).count()
    is_damage_row = F.col("damage_type").isNotNull()
    top_damage_type = F.min(
        F.when(is_damage_row, F.struct(-F.col("count"), "damage_type"))
    )["damage_type"]
    weekly_df = counts_df.groupBy(*group_keys).agg(
        F.sum(F.when(is_damage_row, F.col("count"))).alias("n_reports"),
        F.count("country").alias("n_countries"),
        top_damage_type.alias("top_damage_type"),
    )

    threshold = F.greatest(
        F.lit(min_reports), F.col("n_prior") * growth / BASELINE_WEEKS
    )
    return (
        weekly_df.withColumn("n_prior", _sum_baseline_weeks("n_reports", "product"))
        .filter(
            (F.col("n_reports") >= threshold) & (F.col("n_countries") >= min_countries)
        )
        .select(*group_keys, "n_reports", "n_countries", "n_prior", "top_damage_type")
    )


def compute_change_impact(
    calls: DataFrame, change_date: dt.date, days: int = 28
) -> DataFrame:
    """Compare each topic's volume and sentiment in the ``days`` before and after a change.

    ``change_date`` belongs to the after period. ``shift`` is the difference of the two means, and
    ``std_error`` is its standard error.
    """
    period_length = dt.timedelta(days)
    call_date = F.col("date_created")
    period_filters = {
        "before": call_date < change_date,
        "after": call_date >= change_date,
    }
    in_range_df = calls.filter(
        (call_date >= change_date - period_length)
        & (call_date < change_date + period_length)
    )
    totals_df = in_range_df.groupBy("primary_topic").agg(
        *(
            F.struct(
                F.count_if(in_period).alias("n_calls"),
                to_wide_decimal(F.count(F.when(in_period, F.col("sentiment")))).alias(
                    "n"
                ),
                to_wide_decimal(F.sum(F.when(in_period, to_scaled_score()))).alias(
                    "units"
                ),
                F.var_samp(F.when(in_period, F.col("sentiment"))).alias("variance"),
            ).alias(period)
            for period, in_period in period_filters.items()
        )
    )
    before, after = F.col("before"), F.col("after")
    shift_numerator = after["units"] * before["n"] - before["units"] * after["n"]
    shift_variance = sum(
        F.try_divide(stats["variance"], stats["n"]) for stats in (before, after)
    )
    return totals_df.select(
        "primary_topic",
        before["n_calls"].alias("n_before"),
        after["n_calls"].alias("n_after"),
        mean_of_scaled_scores(before["units"], before["n"], SCORE_PLACES).alias(
            "avg_before"
        ),
        mean_of_scaled_scores(after["units"], after["n"], SCORE_PLACES).alias(
            "avg_after"
        ),
        mean_of_scaled_scores(
            shift_numerator, before["n"] * after["n"], SCORE_PLACES
        ).alias("shift"),
        F.sqrt(shift_variance).alias("std_error"),
    )


def _trailing_days_window(
    partition_col: str, date_col: str, start_days_ago: int, end_days_ago: int
) -> WindowSpec:
    return (
        Window.partitionBy(partition_col)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(-start_days_ago, -end_days_ago)
    )


def _sum_baseline_weeks(count_col: str, partition_col: str) -> Column:
    baseline_window = _trailing_days_window(
        partition_col, "week_start", 7 * BASELINE_WEEKS, 1
    )
    return F.coalesce(F.sum(count_col).over(baseline_window), F.lit(0))
