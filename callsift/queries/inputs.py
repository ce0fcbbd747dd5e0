"""Load a dataset's calls with only the enrichment steps that a query needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callsift.functions.text import is_long_enough
from callsift.operators.language import LanguageDetector
from callsift.operators.stop_words import StopWords
from callsift.plans.enrichment import Enricher
from callsift.session import run_concurrently
from callsift.sources.dataset import Dataset


def translator(data: Dataset) -> Enricher:
    return Enricher.from_dataset(data, sentiment=False, topics=False)


def load_translator_and_stop_words(data: Dataset) -> tuple[Enricher, StopWords]:
    translate, stop_words = run_concurrently(
        data.spark,
        lambda: translator(data),
        lambda: StopWords(data.table("stop_words")),
    )
    return translate, stop_words


def get_calls_with_language(spark: SparkSession, folder: str) -> DataFrame:
    data = Dataset(spark, folder)
    return LanguageDetector(data.table("language_profiles"))(
        data.calls().filter(is_long_enough())
    )


def get_translated_calls(spark: SparkSession, folder: str) -> DataFrame:
    return get_enriched_calls(spark, folder, sentiment=False, topics=False)


def get_scored_calls(spark: SparkSession, folder: str) -> DataFrame:
    return get_enriched_calls(spark, folder, topics=False)


def get_classified_calls(spark: SparkSession, folder: str) -> DataFrame:
    return get_enriched_calls(spark, folder, sentiment=False)


def get_enriched_calls(spark: SparkSession, folder: str, **steps: bool) -> DataFrame:
    data = Dataset(spark, folder)
    enrich, calls = run_concurrently(
        spark, lambda: Enricher.from_dataset(data, **steps), data.calls
    )
    return enrich(calls)
