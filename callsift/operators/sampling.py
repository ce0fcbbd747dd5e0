"""Deterministic, hash-based sampling of calls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.functions.text import is_long_enough

SAMPLE_PERCENT = 30
SAMPLE_SEED = 42


def sample_calls(
    calls: DataFrame,
    percent: int = SAMPLE_PERCENT,
    seed: int = SAMPLE_SEED,
    key: str | Sequence[str] = "interaction_id",
) -> DataFrame:
    """Sample about ``percent`` percent of the calls that are long enough to analyse.

    Selection depends only on the seed and the call's key, so it is stable across file layouts, task
    retries and appends. Sample before enriching: Spark will not push this filter below enrichment.
    """
    key_columns = [key] if isinstance(key, str) else key
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), *key_columns))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100
    return calls.filter((bucket < percent) & is_long_enough())
