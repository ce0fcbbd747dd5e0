"""Top-k selection and deduplication per group, without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank`` column.

    Spark also applies the limit before the shuffle (``WindowGroupLimit``), so even a heavily skewed
    group contributes at most ``k`` rows per input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], *version_cols: str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version_cols`` (nulls last)."""
    return top_k_per_group(
        rows, keys, [F.desc_nulls_last(name) for name in version_cols], 1
    ).drop("rank")
