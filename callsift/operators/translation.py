"""Word-by-word translation into English that preserves transcript formatting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.text import WORD_PATTERN, find_all
from callsift.operators.language import needs_translation
from callsift.operators.lookup import Lookup


def deduplicate_glossary(glossary: DataFrame) -> DataFrame:
    """Keep the first ``english`` value, in code point order, for each lowercased ``term``."""
    non_null = glossary.dropna(subset=["term", "english"])
    return non_null.groupBy(F.lower("term").alias("term")).agg(
        F.min("english").alias("english")
    )


class GlossaryTranslator:
    """Adds ``translated_transcript`` to rows with ``transcript`` and ``original_language``.

    English passes through. In other texts, listed words are replaced whatever their case, and
    everything else stays exactly as written. ``glossary`` has the columns ``term`` and ``english``.
    """

    def __init__(self, glossary: DataFrame):
        words = deduplicate_glossary(glossary).filter(F.col("term").rlike(WORD_PATTERN))
        self._lookup = Lookup.of(words.toDF("key", "value"))

        def translate_token(token: Column) -> Column:
            # Most separators are a single space, so skip the lookup for those.
            return F.coalesce(
                F.when(token != " ", self._lookup.get(F.lower(token))), token
            )

        tokens = F.when(
            needs_translation(), find_all("transcript", rf"{WORD_PATTERN}|\P{{L}}+")
        )
        self._keys = F.transform(tokens, F.lower)
        self._english = F.coalesce(
            F.array_join(F.transform(tokens, translate_token), ""), "transcript"
        )

    def __call__(self, rows: DataFrame) -> DataFrame:
        return self._lookup.compute(
            rows, self._keys, translated_transcript=self._english
        )
