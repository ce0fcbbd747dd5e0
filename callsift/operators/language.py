"""Language detection from transcript text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.text import tokens
from callsift.operators.scoring import CueScorer

ENGLISH = "en"
UNKNOWN = "unknown"


def needs_translation() -> Column:
    """Return a predicate matching rows not detected as English, including ``unknown``."""
    return F.col("original_language") != ENGLISH


class LanguageDetector:
    """Adds ``original_language``: the highest-scoring profile, or ``unknown`` if none matches.

    ``profiles`` has the columns ``lang``, ``feature`` and ``weight``. Features are word tokens by
    default; pass ``char_ngrams`` as ``features`` for character n-gram profiles.
    """

    def __init__(self, profiles: DataFrame, features: Callable[[str], Column] = tokens):
        self._scorer = CueScorer(
            profiles.withColumnsRenamed({"lang": "label", "feature": "term"})
        )
        self._features = features("transcript")
        best_match = F.get(self._scorer.ranking(self._features), 0)
        self._language = F.coalesce(best_match["label"], F.lit(UNKNOWN))

    def __call__(self, rows: DataFrame) -> DataFrame:
        return self._scorer.lookup.compute(
            rows, self._features, original_language=self._language
        )
