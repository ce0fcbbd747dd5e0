"""Support for custom Python text functions as Spark UDFs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.operators.columns import compute_once
from callsift.operators.language import UNKNOWN
from callsift.session import register_pickle_by_value

# Maps the agent's localized speaker tag to its language code.
AGENT_TAGS = {"agent": "en", "berater": "de", "conseiller": "fr", "agente": "es"}


def register_text_function(
    spark: SparkSession,
    name: str,
    function: Callable[[str], str],
    fallback: str = UNKNOWN,
) -> None:
    """Register ``function`` as an Arrow UDF, callable from SQL as ``name(text)``.

    The UDF returns ``fallback`` if the text is null or the function raises or returns a non-string.
    """

    def call_with_fallback(text: str | None) -> str:
        try:
            result = fallback if text is None else function(text)
        except Exception:
            return fallback
        return result if isinstance(result, str) else fallback

    def apply_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [call_with_fallback(text) for text in texts.to_pylist()], pa.string()
        )

    register_pickle_by_value()
    spark.udf.register(name, F.arrow_udf(apply_batch, "string"))


@dataclass(frozen=True)
class UdfLanguageDetector:
    """Adapts a registered SQL function for use as an enricher's language detector."""

    function_name: str

    def __call__(self, rows: DataFrame) -> DataFrame:
        language = F.call_function(self.function_name, F.col("transcript"))
        return compute_once(rows, original_language=language)


def language_of_opening_tag(transcript: str) -> str:
    """Detect the language from the agent's opening speaker tag (an example detector)."""
    tag, colon, _ = transcript.partition(":")
    if not colon:
        raise ValueError("the transcript has no speaker tag")
    return AGENT_TAGS[tag.strip(" ").lower()]
