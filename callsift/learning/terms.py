"""Shared utilities for supervised jobs: the holdout split and discriminative term learning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.operators.joins import join_skewed
from callsift.sources.scratch import materialize

HOLDOUT_MODULUS = 5

# Sentinel term treated as present in every text. Its count equals the number of texts, and a label
# that lists it with weight 0 is the default when no other term matches.
CATCH_ALL_TERM = ""


def is_held_out(key: str = "interaction_id") -> Column:
    """Return whether a row's label is held out of training for model evaluation."""
    return F.col(key) % HOLDOUT_MODULUS == 0


def learn_discriminative_terms(examples: DataFrame) -> DataFrame:
    """Learn ``(label, term, weight)`` from rows of ``choice``, ``label`` and distinct ``terms``.

    Each label is compared with the other labels of the same ``choice``. A term's weight is the
    floored lower bound of the 95% confidence interval of its log odds ratio, so rare terms, weak
    terms and label noise get no weight. All terms with a positive weight are returned.
    """
    occurrences = examples.withColumn(
        "term", F.explode(F.array_append("terms", CATCH_ALL_TERM))
    )
    counts = materialize(
        occurrences.groupBy("choice", "label", "term").count(), "counts"
    )
    # Each window partition holds only one row per label.
    term_total = F.sum("count").over(Window.partitionBy("choice", "term"))
    counts = counts.withColumn("with_term", term_total)

    label_totals = counts.filter(F.col("term") == CATCH_ALL_TERM).selectExpr(
        "choice", "label", "count AS with_label", "with_term AS total"
    )
    candidates = counts.filter(
        (F.col("term") != CATCH_ALL_TERM) & (F.col("count") >= 2)
    )
    contingency = join_skewed(candidates, label_totals, ["choice", "label"], ["term"])

    both, label_only, term_only, neither = cells = [
        F.expr(cell) + 0.5
        for cell in (
            "count",
            "with_label - count",
            "with_term - count",
            "total - with_label - with_term + count",
        )
    ]
    log_odds = F.log(both * neither / (label_only * term_only))
    std_error = F.sqrt(sum(1 / cell for cell in cells))
    weighted = contingency.withColumn(
        "weight", F.floor(log_odds - 2 * std_error).cast("int")
    )
    return weighted.filter(F.col("weight") > 0).select("label", "term", "weight")


def build_default_terms(labels: DataFrame) -> DataFrame:
    """Build term rows that make each ``label`` the default for texts with no matching terms."""
    return labels.select(
        "label", F.lit(CATCH_ALL_TERM).alias("term"), F.lit(0).alias("weight")
    )
