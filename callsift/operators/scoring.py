"""Label scoring from weighted cue words, shared by language detection and classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.arrays import transform_sql, let
from callsift.operators.lookup import Lookup


def deduplicate_cues(cues: DataFrame) -> DataFrame:
    """Clean manually maintained ``(label, term, weight)`` rows and partition them by term.

    Drops rows with nulls, lowercases terms, and keeps the maximum weight per label and term.
    """
    return (
        cues.selectExpr("label", "lower(term) AS term", "bigint(weight) AS weight")
        .dropna()
        .repartition("term")
        .groupBy("label", "term")
        .agg(F.max("weight").alias("weight"))
    )


class CueScorer:
    """Scores each label by summing the weights of its terms over all occurrences in a text."""

    def __init__(self, cues: DataFrame):
        by_term = deduplicate_cues(cues).groupBy(F.col("term").alias("key"))
        self.lookup = Lookup.of(
            by_term.agg(
                F.expr("sort_array(collect_list(struct(label, weight))) AS value")
            )
        )

    def ranking(self, words: Column) -> Column:
        """Return an array of ``(label, score)`` for labels with at least one match in ``words``.

        Sorted by score descending, with ties broken by label in code point order.
        """
        scores = let(
            F.array_compact(F.transform(words, self.lookup.code)), self._scores
        )
        ranked = F.sort_array(
            transform_sql(scores, "s -> struct(-s.value AS negated, s.key AS label)")
        )
        return transform_sql(
            ranked, "s -> struct(s.label AS label, -s.negated AS score)"
        )

    def _scores(self, codes: Column) -> Column:
        # Thousands of terms share a few label/weight combinations, so aggregate per distinct code.
        def accumulate_scores(acc: Column, code: Column) -> Column:
            weights = F.map_from_entries(self.lookup.decode(code))
            return let(
                F.size(codes) - F.size(F.array_remove(codes, code)),
                lambda count: F.map_zip_with(
                    acc,
                    weights,
                    lambda _, score, weight: F.zeroifnull(score)
                    + F.zeroifnull(weight * count),
                ),
            )

        empty_scores = F.expr("cast(map() AS map<string, bigint>)")
        return F.map_entries(
            F.aggregate(F.array_distinct(codes), empty_scores, accumulate_scores)
        )
