"""The main enrichment job: adds language, translation, sentiment, topic and subtopic to calls."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.functions.scores import round_score
from callsift.functions.text import is_long_enough
from callsift.operators.analyzer import Analyzer, apply_analyzers
from callsift.operators.classification import TopicClassifier
from callsift.operators.dialogue import assemble_transcripts
from callsift.operators.language import LanguageDetector
from callsift.operators.sentiment import SentimentScorer
from callsift.operators.translation import GlossaryTranslator
from callsift.schemas import INCREMENTAL_RESULTS_SCHEMA
from callsift.session import run_concurrently
from callsift.sources.catalog import Database, to_ddl
from callsift.sources.dataset import Dataset
from callsift.sources.scratch import scratch_scope

PROCESSED_TABLE = "processed_calls"
PROCESSED_CHATS_TABLE = "processed_chats"
APPENDED_TABLE = "appended_calls"

# Columns of a processed table: those passed through from the source and those added by enrichment.
CALL_COLUMNS = ("interaction_id", "date_created", "country", "product")
RESULT_COLUMNS = (
    "original_language",
    "translated_transcript",
    "sentiment",
    "primary_topic",
    "secondary_topic",
)

# An Enricher or a ModelEnricher: drops calls that are too short and adds the result columns.
EnrichFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Enricher:
    """Enriches calls using word lists. Omit an optional step to avoid its cost.

    Calls too short to analyse are dropped; all others keep their columns and need no key. With word
    lists of typical size, the whole pipeline runs in the scan stage without a shuffle.
    """

    detector: Callable[[DataFrame], DataFrame]
    translator: GlossaryTranslator
    scorer: Analyzer | None = None
    classifier: Analyzer | None = None

    @classmethod
    def from_dataset(
        cls,
        data: Dataset,
        *,
        sentiment: bool = True,
        topics: bool = True,
        taxonomy: DataFrame | None = None,
    ) -> Enricher:
        """Build an enricher from a dataset's word lists. ``taxonomy`` overrides the dataset's."""
        read_table = data.table
        taxonomy_df = (
            read_table("interaction_topics")
            if topics and taxonomy is None
            else taxonomy
        )
        steps = run_concurrently(
            data.spark,
            lambda: LanguageDetector(read_table("language_profiles")),
            lambda: GlossaryTranslator(read_table("glossary")),
            lambda: (
                SentimentScorer(read_table("sentiment_lexicon")) if sentiment else None
            ),
            lambda: (
                TopicClassifier(taxonomy_df, read_table("label_terms"))
                if topics
                else None
            ),
        )
        return cls(*steps)

    def __call__(self, calls: DataFrame) -> DataFrame:
        df = self.translator(self.detector(calls.filter(is_long_enough())))
        analyzers = [step for step in (self.scorer, self.classifier) if step]
        return (
            apply_analyzers(df, "translated_transcript", *analyzers)
            if analyzers
            else df
        )


def get_result_columns(enriched: DataFrame) -> list[str]:
    """Return the result columns present in ``enriched``, which lacks those of omitted steps."""
    return [name for name in RESULT_COLUMNS if name in enriched.columns]


def store_enriched(
    calls: DataFrame,
    enrich: EnrichFn,
    database: Database,
    table: str = PROCESSED_TABLE,
    copied: Sequence[str] = CALL_COLUMNS,
) -> DataFrame:
    """Overwrite the processed table with the enriched ``calls`` and return the stored table."""
    with scratch_scope(database.spark):
        enriched = enrich(calls.select(*copied, "transcript"))
        output_columns = (*copied, "transcript", *get_result_columns(enriched))
        return database.replace(table, enriched.select(*output_columns))


def store_enriched_chats(
    turns: DataFrame,
    enrich: EnrichFn,
    database: Database,
    table: str = PROCESSED_CHATS_TABLE,
) -> DataFrame:
    """Assemble chat turns into conversations, then enrich and store them like calls."""
    chats = assemble_transcripts(turns)
    return store_enriched(
        chats, enrich, database, table, ("conversation_id", "n_turns")
    )


def build_incremental_ddl(calls: DataFrame, copied: Sequence[str]) -> str:
    """Return the DDL column list for the target table of :func:`build_incremental_rows`."""
    return ", ".join(
        filter(None, [to_ddl(calls.select(*copied)), INCREMENTAL_RESULTS_SCHEMA])
    )


def build_incremental_rows(
    calls: DataFrame, enrich: EnrichFn, copied: Sequence[str]
) -> DataFrame:
    """Enrich calls for appending, rounding scores to two decimals and dropping null translations."""
    enriched = enrich(calls.select(*copied, "transcript"))
    if "sentiment" in enriched.columns:
        enriched = enriched.withColumn("sentiment", round_score())
    return enriched.filter(F.col("translated_transcript").isNotNull()).select(
        *copied,
        F.col("transcript").alias("source_transcript"),
        *get_result_columns(enriched),
    )


def append_enriched(
    calls: DataFrame,
    enrich: EnrichFn,
    database: Database,
    table: str = APPENDED_TABLE,
    copied: Sequence[str] = CALL_COLUMNS,
) -> DataFrame:
    """Append the enriched ``calls`` to a table that timestamps each inserted row.

    The caller must pass only new calls. Use ``IncrementalEnrichment`` to track them automatically.
    """
    database.create(table, build_incremental_ddl(calls, copied), reset=False)
    with scratch_scope(database.spark):
        database.insert(table, build_incremental_rows(calls, enrich, copied))
    return database.read(table)


def reclassify(
    classifier: Analyzer, database: Database, table: str = PROCESSED_TABLE
) -> DataFrame:
    """Reclassify a processed table after a taxonomy change, reusing its stored translations.

    The previous labels are kept as ``old_topic`` and ``old_subtopic``. Returns the number of calls
    for each transition from an old label pair to a new one.
    """
    stored = database.read(table).drop("old_topic", "old_subtopic")
    with_old_labels = stored.withColumnsRenamed(
        {"primary_topic": "old_topic", "secondary_topic": "old_subtopic"}
    )
    reclassified = classifier(with_old_labels).select(
        *stored.columns, "old_topic", "old_subtopic"
    )
    transitions = database.replace(table, reclassified).groupBy(
        "old_topic",
        "old_subtopic",
        F.col("primary_topic").alias("new_topic"),
        F.col("secondary_topic").alias("new_subtopic"),
    )
    return transitions.agg(F.count("*").alias("n_calls"))
