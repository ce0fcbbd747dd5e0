"""Helpers for adding columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression exactly once per row.

    Catalyst inlines a projected expression into every downstream filter on it, including null
    checks inferred from joins, which would analyze a text several times. It never duplicates a
    generator, so the values are passed through a single-row generator as an optimization barrier.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    extended = rows.select("*", F.inline_outer(F.array(values)))
    replaced_cols = [rows[name] for name in columns if name in rows.columns]
    return extended.drop(*replaced_cols) if replaced_cols else extended
