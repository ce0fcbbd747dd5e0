"""Token-based text analyzers that can share a single tokenization pass."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.arrays import let
from callsift.functions.text import tokens
from callsift.operators.columns import compute_once


class Analyzer(ABC):
    """Base class for deriving columns, such as sentiment or topic, from tokenized text."""

    @abstractmethod
    def bind(self, rows: DataFrame, words: Column) -> DataFrame:
        """Bind the lookups that :meth:`verdict` needs for ``words``."""

    @abstractmethod
    def verdict(self, words: Column) -> Column:
        """Return a struct of the output columns. ``words`` is cheap to reference repeatedly."""

    def __call__(
        self, rows: DataFrame, text: str = "translated_transcript"
    ) -> DataFrame:
        return apply_analyzers(rows, text, self)


def apply_analyzers(rows: DataFrame, text: str, *analyzers: Analyzer) -> DataFrame:
    """Add the output columns of all ``analyzers``, tokenizing each text only once."""
    words = tokens(text)
    bound = rows
    for analyzer in analyzers:
        bound = analyzer.bind(bound, words)
    results = let(
        words, lambda w: F.struct(*(analyzer.verdict(w) for analyzer in analyzers))
    )
    analyzed = compute_once(bound, _verdicts=results)
    new_cols = {
        name: f"_verdicts.{field.name}.{name}"
        for field in analyzed.schema["_verdicts"].dataType
        for name in field.dataType.names
    }
    return analyzed.selectExpr(
        *({name: f"`{name}`" for name in rows.columns} | new_cols).values()
    )
