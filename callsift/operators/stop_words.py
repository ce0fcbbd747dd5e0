"""Stop word removal and masking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.operators.lookup import Lookup


class StopWords:
    """A stop word set built from the lowercased ``term`` column of a table."""

    def __init__(self, stop_words: DataFrame):
        terms = stop_words.select(F.lower("term").alias("key")).dropna().distinct()
        self._lookup = Lookup.of(terms.withColumn("value", F.lit(True)))

    def remove(self, df: DataFrame, words: Column, output_col: str) -> DataFrame:
        """Add an array column of ``words`` without stop words, preserving order and duplicates."""
        filtered_words = F.filter(words, lambda word: self._lookup.code(word).isNull())
        return self._lookup.compute(df, words, **{output_col: filtered_words})

    def blank(self, df: DataFrame, words: Column, output_col: str) -> DataFrame:
        """Add an array column of ``words`` with each stop word replaced by null."""
        masked_words = F.transform(
            words, lambda word: F.when(self._lookup.code(word).isNull(), word)
        )
        return self._lookup.compute(df, words, **{output_col: masked_words})
