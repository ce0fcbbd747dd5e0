"""Queries for topic discovery, consolidation and summarisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.learning import clusters, synonyms
from callsift.operators import discovery, proposals, replies, summaries
from callsift.operators.sampling import sample_calls
from callsift.operators.sentiment import SentimentScorer
from callsift.operators.stop_words import StopWords
from callsift.operators.taxonomy import FALLBACK_LABEL, summarize_taxonomy
from callsift.plans import flows, loading
from callsift.plans.enrichment import Enricher
from callsift.queries import inputs
from callsift.reports import aspects
from callsift.session import run_concurrently
from callsift.sources.catalog import Database
from callsift.sources.dataset import Dataset


def seed_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """Store the taxonomy in a typed table, and list the candidate subtopics for each topic."""
    topic_pairs = Dataset(spark, folder).table("interaction_topics")
    return summarize_taxonomy(
        loading.seed_taxonomy(topic_pairs, Database.temporary(spark))
    )


def sample_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deterministic 30 percent sample used for topic discovery."""
    sample = sample_calls(Dataset(spark, folder).table("call_transcripts"))
    return sample.select("interaction_id", "date_created", "transcript")


def discover_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Propose eight topics of at most five words from a sample of the calls."""
    data = Dataset(spark, folder)
    translate, stop_words = inputs.load_translator_and_stop_words(data)
    topics = discovery.propose_topics(translate(sample_calls(data.calls())), stop_words)
    return topics.select("rank", "topic", "n_texts")


def discover_missing_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Propose topics missing from the taxonomy, based on all unclassified calls."""
    calls, stop_words = _load_classified_calls_and_stop_words(spark, folder)
    topic = F.col("primary_topic")
    unclassified_calls = calls.filter(topic.isNull() | (topic == FALLBACK_LABEL))
    topics = discovery.propose_topics(unclassified_calls, stop_words)
    return topics.withColumnRenamed("first", "first_date")


def classify_into_discovered_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Discover a taxonomy, classify all calls into it and report sentiment per topic."""
    data = Dataset(spark, folder)
    return flows.report_on_discovered_topics(
        data.calls(),
        Enricher.from_dataset(data, topics=False),
        data.table("stop_words"),
        Database.temporary(spark),
    )


def approx_frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Find the bigrams that occur in at least 1 percent of calls."""
    data = Dataset(spark, folder)
    translate, stop_words = inputs.load_translator_and_stop_words(data)
    return discovery.find_frequent_phrases(translate(data.calls()), stop_words)


def cluster_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Group all calls into eight named clusters, without labels or a hosted model."""
    data = Dataset(spark, folder)
    translate, stop_words = inputs.load_translator_and_stop_words(data)
    return clusters.cluster_calls(translate(data.calls()), stop_words)


def summarize_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the three most representative sentences from each topic's calls."""
    calls, stop_words = _load_classified_calls_and_stop_words(spark, folder)
    return summaries.summarize_groups(calls, "primary_topic", stop_words)


def aspect_opinions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sentiment for the product features and service aspects that customers mention."""
    data = Dataset(spark, folder)
    translate, stop_words = inputs.load_translator_and_stop_words(data)
    scorer = SentimentScorer(data.table("sentiment_lexicon"))
    return aspects.compute_aspect_opinions(translate(data.calls()), scorer, stop_words)


def consolidate_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the topic lists of all logged discovery runs into a single list of eight topics."""
    return proposals.consolidate_proposals(_load_proposals(spark, folder))


def group_similar_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Group similarly worded topic proposals, naming each group after its most frequent variant."""
    return proposals.group_topic_families(_load_proposals(spark, folder))


def consolidate_topics_by_meaning(spark: SparkSession, folder: str) -> DataFrame:
    """Build a two-level taxonomy from all topic proposals, merging those that use synonyms."""
    return synonyms.build_semantic_taxonomy(_load_proposals(spark, folder))


def _load_proposals(spark: SparkSession, folder: str) -> DataFrame:
    return replies.parse_proposals(Dataset(spark, folder).table("model_replies"))


def _load_classified_calls_and_stop_words(spark: SparkSession, folder: str) -> list:
    return run_concurrently(
        spark,
        lambda: inputs.get_classified_calls(spark, folder),
        lambda: StopWords(Dataset(spark, folder).table("stop_words")),
    )
