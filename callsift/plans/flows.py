"""Entry points for end-to-end batch pipelines."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.functions.requests import CLASSIFICATION_TASK
from callsift.models.answers import ResponseCache
from callsift.models.client import Model
from callsift.models.inference import ENRICHMENT_COLUMNS, ModelEnricher
from callsift.operators.classification import TopicClassifier, derive_terms_from_labels
from callsift.operators.discovery import propose_topics
from callsift.operators.sampling import sample_calls
from callsift.operators.stop_words import StopWords
from callsift.operators.taxonomy import FALLBACK_LABEL
from callsift.plans.enrichment import (
    CALL_COLUMNS,
    PROCESSED_TABLE,
    RESULT_COLUMNS,
    EnrichFn,
    Enricher,
    store_enriched,
)
from callsift.plans.loading import TAXONOMY_TABLE, load_exports, seed_taxonomy
from callsift.reports.sentiment import rollup_by_topic_and_subtopic, aggregate_sentiment
from callsift.schemas import RECORD_KEY
from callsift.session import run_concurrently
from callsift.sources.catalog import Database
from callsift.sources.dataset import Dataset, rebalance_scan
from callsift.sources.exports import ExportFolder
from callsift.sources.scratch import scratch_scope

REPORT_TABLE = "sentiment_reports"


def build_enricher(
    word_lists: Dataset,
    taxonomy: DataFrame | None = None,
    model: Model | None = None,
    task_description: str | None = CLASSIFICATION_TASK,
    database: Database | None = None,
) -> EnrichFn:
    """Build an enricher that uses ``model`` if given, and the word lists otherwise.

    If ``database`` is given, model responses are cached there for later runs to reuse.
    """
    if model is None:
        return Enricher.from_dataset(word_lists, taxonomy=taxonomy)
    cache = database and ResponseCache.of(database)
    return ModelEnricher.from_dataset(
        word_lists, model, task_description, taxonomy, cache
    )


def enrich_table(
    source: DataFrame,
    taxonomy: DataFrame,
    word_lists: Dataset,
    database: Database,
    target: str = PROCESSED_TABLE,
    model: Model | None = None,
) -> DataFrame:
    """Overwrite the ``target`` table with the enriched calls from ``source`` and return it."""
    enrich = build_enricher(word_lists, taxonomy, model, database=database)
    return store_enriched(
        source, enrich, database, target, _get_passthrough_columns(source)
    )


def enrich_resumably(
    calls: DataFrame,
    word_lists: Dataset,
    model: Model,
    cache: ResponseCache,
    database: Database,
    table: str = PROCESSED_TABLE,
) -> DataFrame:
    """Overwrite the processed table, recording which run requested each model response.

    A failed run leaves the table unchanged, and its responses stay cached for the next run.
    """
    run_columns = {
        "translation_run": F.col("translated_transcript_run"),
        "sentiment_run": F.col("sentiment_run"),
        "topic_run": F.col("primary_topic_run"),
    }
    enrich = ModelEnricher.from_dataset(word_lists, model, answers=cache)
    input_columns = [*_get_passthrough_columns(calls), "transcript"]
    with scratch_scope(database.spark):
        enriched = enrich(calls.select(input_columns)).withColumns(run_columns)
        return database.replace(
            table, enriched.select(*input_columns, *RESULT_COLUMNS, *run_columns)
        )


def retry_failed(
    enricher: ModelEnricher, database: Database, table: str = PROCESSED_TABLE
) -> DataFrame:
    """Retry model requests for the null results in a processed table, and overwrite the table.

    Existing results are neither requested again nor changed. The same applies to calls whose
    cached response says that no label matches.
    """
    stored = database.read(table)
    is_incomplete = F.greatest(*(F.col(name).isNull() for name in ENRICHMENT_COLUMNS))
    with scratch_scope(database.spark):
        retried = enricher.fill_gaps(stored.filter(is_incomplete)).select(
            stored.columns
        )
        return database.replace(
            table, stored.filter(~is_incomplete).unionByName(retried)
        )


def build_reports_from_exports(
    exports: ExportFolder,
    word_lists: Dataset,
    database: Database,
    model: Model | None = None,
) -> DataFrame:
    """Build both sentiment reports from a folder of CSV exports, with a full refresh of the tables.

    Writes the transcripts, load history, taxonomy, processed calls and reports to ``database``.
    """

    def prepare_enricher() -> EnrichFn:
        taxonomy = seed_taxonomy(word_lists.table("interaction_topics"), database)
        return build_enricher(word_lists, taxonomy, model, database=database)

    calls, enricher = run_concurrently(
        database.spark, lambda: load_exports(exports, database), prepare_enricher
    )
    processed = store_enriched(
        rebalance_scan(calls),
        enricher,
        database,
        copied=_get_passthrough_columns(calls),
    )
    reports = rollup_by_topic_and_subtopic(processed).withColumnRenamed(
        "level", "report"
    )
    return database.replace(REPORT_TABLE, reports).orderBy(
        F.desc("report"), F.desc_nulls_first("avg_sentiment_score")
    )


def discover_topics_from_exports(
    exports: ExportFolder, word_lists: Dataset, database: Database
) -> DataFrame:
    """Fully reload a folder of CSV exports and propose topics from a sample of the stored calls.

    Each topic includes the file and record of the first sampled call that mentions it.
    """
    sample = sample_calls(
        rebalance_scan(load_exports(exports, database)), key=RECORD_KEY
    )
    translate = Enricher.from_dataset(word_lists, sentiment=False, topics=False)
    calls = translate(sample.withColumn("key", F.struct(*RECORD_KEY)))
    topics = propose_topics(
        calls, StopWords(word_lists.table("stop_words")), first="key"
    )
    example_columns = [
        F.col("first")[field].alias(f"example_{field}") for field in RECORD_KEY
    ]
    return topics.select("rank", "topic", "n_texts", *example_columns)


def report_on_discovered_topics(
    calls: DataFrame, enricher: Enricher, stop_words: DataFrame, database: Database
) -> DataFrame:
    """Discover and store a taxonomy from a sample, then report sentiment by topic for all calls."""
    translate = replace(enricher, scorer=None, classifier=None)
    topics = propose_topics(translate(sample_calls(calls)), StopWords(stop_words))
    topic_pairs = topics.select("topic", F.lit(FALLBACK_LABEL).alias("subtopic"))
    taxonomy = database.replace(TAXONOMY_TABLE, topic_pairs)
    classifier = TopicClassifier(
        taxonomy, derive_terms_from_labels(taxonomy, stop_words)
    )
    return aggregate_sentiment(
        replace(enricher, classifier=classifier)(calls), "primary_topic"
    )


def _get_passthrough_columns(calls: DataFrame) -> list[str]:
    """Return the source columns to keep. Loaded exports are keyed by file and record, not by id."""
    return [name for name in (*RECORD_KEY, *CALL_COLUMNS) if name in calls.columns]
