"""Lexicon-based sentiment scoring with negation handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.arrays import let
from callsift.functions.scores import SCORE_PLACES, rounded_ratio
from callsift.operators.analyzer import Analyzer
from callsift.operators.lookup import Lookup

# Words that flip the sign of the word directly after them.
NEGATORS = ("not", "never")

# SQL lambda that aggregates a text's signed word weights into the evidence struct.
_EVIDENCE_SQL = """
    weights -> struct(
        aggregate(weights, 0L, (sum, weight) -> sum + weight) AS net,
        aggregate(weights, 0L, (sum, weight) -> sum + abs(weight)) AS strength,
        bigint(array_size(weights)) AS n_matches)
"""


def is_negated(words: Column, index: Column) -> Column:
    return F.get(words, index - 1).isin(*NEGATORS)


def compute_sentiment_score(net: Column, strength: Column) -> Column:
    """Compute the score from the sum of weights (``net``) and of absolute weights (``strength``).

    Adding one to the denominator smooths the score, so weak evidence stays away from -1 and 1.
    """
    return rounded_ratio(net, strength + 1, SCORE_PLACES)


def deduplicate_lexicon(lexicon: DataFrame) -> DataFrame:
    """Return the maximum ``weight`` for each lowercased ``term``."""
    non_null = lexicon.dropna(subset=["term", "weight"])
    return non_null.groupBy(F.lower("term").alias("term")).agg(
        F.max("weight").cast("bigint").alias("weight")
    )


class SentimentScorer(Analyzer):
    """Adds ``sentiment`` (four decimal places, 0 if no word matches) and its ``evidence``.

    The evidence is a ``(net, strength, n_matches)`` struct whose fields can be summed across texts.
    ``lexicon`` has the columns ``term`` and ``weight``.
    """

    def __init__(self, lexicon: DataFrame):
        self._lookup = Lookup.of(deduplicate_lexicon(lexicon).toDF("key", "value"))

    def bind(self, df: DataFrame, words: Column) -> DataFrame:
        return self._lookup.bind(df, words)

    def without_mood_words(
        self, df: DataFrame, words: Column, output_col: str
    ) -> DataFrame:
        """Add an array column of ``words`` with lexicon terms and negators removed."""
        neutral_words = F.filter(
            words, lambda w: self._lookup.code(w).isNull() & ~w.isin(*NEGATORS)
        )
        return self._lookup.compute(df, words, **{output_col: neutral_words})

    def verdict(self, words: Column) -> Column:
        def signed_weight(word: Column, i: Column) -> Column:
            return self._lookup.get(word) * F.when(is_negated(words, i), -1).otherwise(
                1
            )

        return let(
            let(F.array_compact(F.transform(words, signed_weight)), _EVIDENCE_SQL),
            lambda evidence: F.struct(
                compute_sentiment_score(evidence["net"], evidence["strength"]).alias(
                    "sentiment"
                ),
                evidence.alias("evidence"),
            ),
        )
