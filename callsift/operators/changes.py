"""Change data capture (CDC) for calls, where events may be duplicated or arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.functions.text import is_long_enough
from callsift.operators.ranking import get_latest_records

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"


def filter_valid_inserts(changes: DataFrame) -> DataFrame:
    """Return the inserts whose transcript is long enough to analyze."""
    return changes.filter((F.col("change_action") == INSERT) & is_long_enough())


def compute_net_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the latest change per call, unless ``applied`` has an equal or later sequence number.

    ``is_removed`` flags deletes, as well as changes that leave the transcript too short to analyze.
    """
    valid_changes = changes.filter(F.col("change_action").isin(INSERT, UPDATE, DELETE))
    latest_changes = get_latest_records(valid_changes, ["interaction_id"], "change_seq")
    applied_seqs = applied.filter(F.col("last_change_seq").isNotNull()).select(
        "interaction_id", F.col("last_change_seq").alias("applied_seq")
    )
    is_unapplied = F.col("applied_seq").isNull() | (
        F.col("change_seq") > F.col("applied_seq")
    )
    is_valid_upsert = (F.col("change_action") != DELETE) & is_long_enough()
    return (
        latest_changes.join(applied_seqs, "interaction_id", "left")
        .filter(is_unapplied)
        .withColumn("is_removed", ~is_valid_upsert.eqNullSafe(True))
        .withColumnRenamed("change_seq", "last_change_seq")
        .drop("applied_seq", "change_action", "changed_at")
    )
