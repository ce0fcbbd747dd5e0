"""Data quality checks for the exports, lexicons and taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callsift.operators.reviews import (
    get_reference_translations,
    get_reviewed_sentiments,
    get_reviewed_topics,
)
from callsift.plans.enrichment import Enricher
from callsift.queries import inputs
from callsift.reports import quality
from callsift.sources import exports
from callsift.sources.dataset import Dataset, rebalance_scan


def validate_transcript_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report the validation errors in each CSV export before loading it."""
    files = rebalance_scan(Dataset(spark, folder).table("transcript_files"))
    return exports.build_file_report(
        exports.validate_records(exports.split_files(files))
    )


def language_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the language that staff recorded with the one detected from the text."""
    return quality.compute_language_agreement(
        inputs.get_calls_with_language(spark, folder)
    )


def glossary_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 most frequent untranslated words per language."""
    data = Dataset(spark, folder)
    calls = inputs.get_calls_with_language(spark, folder)
    return quality.find_glossary_gaps(
        calls, data.table("glossary"), data.table("stop_words")
    )


def audit_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicates, case variants, labels without terms and unused entries in the taxonomy."""
    data = Dataset(spark, folder)
    topic_pairs = data.table("interaction_topics")
    label_terms = data.table("label_terms")
    return quality.audit_taxonomy(
        topic_pairs, label_terms, inputs.get_classified_calls(spark, folder)
    )


def evaluate_topic_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute classifier precision and recall per topic, enriching only manually labelled calls."""
    data = Dataset(spark, folder)
    labelled_calls = data.calls().join(
        get_reviewed_topics(data.table("call_reviews")), "interaction_id"
    )
    return quality.compute_precision_recall(
        Enricher.from_dataset(data, sentiment=False)(labelled_calls)
    )


def evaluate_sentiment_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sentiment scores with human ratings of the same calls, per language."""
    data = Dataset(spark, folder)
    rated_calls = data.calls().join(
        get_reviewed_sentiments(data.table("call_reviews")), "interaction_id"
    )
    return quality.compute_sentiment_agreement(
        Enricher.from_dataset(data, topics=False)(rated_calls)
    )


def evaluate_translations(spark: SparkSession, folder: str) -> DataFrame:
    """Measure word overlap between glossary and reference translations, per language."""
    data = Dataset(spark, folder)
    parallel_corpus = data.calls().join(
        get_reference_translations(data.table("call_reviews")), "interaction_id"
    )
    return quality.compute_translation_agreement(
        inputs.translator(data)(parallel_corpus)
    )
