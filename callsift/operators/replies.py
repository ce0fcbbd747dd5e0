"""Parse results from the raw model reply log, which has one row per attempt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions import replies
from callsift.operators.joins import join_skewed
from callsift.operators.ranking import get_latest_records


def get_final_replies(reply_log: DataFrame, task: str) -> DataFrame:
    """Return each request's latest successful ``attempt`` and ``body``, or nulls if all failed."""
    succeeded = F.col("error_text").isNull()
    attempts = reply_log.filter(F.col("task") == task).select(
        "request_id",
        *(F.when(succeeded, F.col(name)).alias(name) for name in ("attempt", "body")),
    )
    return get_latest_records(attempts, ["request_id"], "attempt")


def parse_completions(reply_log: DataFrame) -> DataFrame:
    """Extract each translation's text, with a ``status`` of failed, invalid, missing or ok."""
    parsed = _with_json_value(
        get_final_replies(reply_log, "translate"), replies.COMPLETION_PATH
    )
    status = _json_error_status().otherwise("ok")
    return parsed.select(
        "request_id",
        "attempt",
        status.alias("status"),
        F.col("value").alias("completion"),
    )


def labels(reply_log: DataFrame, taxonomy_df: DataFrame) -> DataFrame:
    """Extract each classification ``label`` and match it to a taxonomy ``topic``, ignoring case.

    ``status`` is failed, invalid, missing, not_offered or ok.
    """
    parsed = _with_json_value(
        get_final_replies(reply_log, "classify"), replies.LABEL_PATH
    )
    topics = taxonomy_df.groupBy(F.lower("topic").alias("key")).agg(
        F.min("topic").alias("topic")
    )
    keyed = parsed.withColumn("key", F.lower("value"))
    status = (
        _json_error_status()
        .when(F.col("topic").isNull(), "not_offered")
        .otherwise("ok")
    )
    return join_skewed(keyed, topics, ["key"], ["request_id"], "left").select(
        "request_id", status.alias("status"), F.col("value").alias("label"), "topic"
    )


def scores(reply_log: DataFrame) -> DataFrame:
    """Parse each ``sentiment`` score to two decimal places.

    ``status`` is failed, invalid, out_of_range or ok.
    """
    body = F.col("body")
    score = replies.parse_score(body, 2)
    scored = get_final_replies(reply_log, "sentiment").withColumn("sentiment", score)
    status = (
        F.when(F.col("attempt").isNull(), "failed")
        .when(~replies.is_json_number(body), "invalid")
        .when(F.col("sentiment").isNull(), "out_of_range")
        .otherwise("ok")
    )
    return scored.select("request_id", status.alias("status"), "sentiment")


def parse_proposals(reply_log: DataFrame) -> DataFrame:
    """Return one ``(run_id, topic)`` row per distinct topic proposed by each discovery run."""
    return get_final_replies(reply_log, "discover").select(
        F.col("request_id").alias("run_id"),
        F.explode(replies.parse_topic_list(F.col("body"))).alias("topic"),
    )


def _with_json_value(df: DataFrame, path: str) -> DataFrame:
    validated = df.withColumn("is_json", replies.is_json(F.col("body")))
    value = replies.extract_json_text_unchecked(F.col("body"), path)
    return validated.withColumn("value", F.when(F.col("is_json"), value))


def _json_error_status() -> Column:
    return (
        F.when(F.col("attempt").isNull(), "failed")
        .when(~F.col("is_json"), "invalid")
        .when(F.col("value").isNull(), "missing")
    )
