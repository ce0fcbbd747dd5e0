"""Per-call queries: language, translation, sentiment, topics, speaker turns and summaries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.operators import dialogue, summaries
from callsift.operators.classification import (
    TextClassifier,
    TopicClassifier,
    derive_terms_from_labels,
    get_taxonomy_terms,
)
from callsift.operators.custom import language_of_opening_tag, register_text_function
from callsift.operators.language import LanguageDetector
from callsift.operators.reviews import get_reviewed_topics
from callsift.operators.taxonomy import Taxonomy
from callsift.plans.enrichment import Enricher, append_enriched, store_enriched_chats
from callsift.plans.flows import enrich_table
from callsift.queries import inputs
from callsift.session import run_concurrently
from callsift.sources.catalog import Database
from callsift.sources.dataset import Dataset
from callsift.streaming.changes import CurrentCalls


def detect_language(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the language code of every call, regardless of length, defaulting to ``unknown``."""
    data = Dataset(spark, folder)
    detected = LanguageDetector(data.table("language_profiles"))(data.calls())
    return detected.select("interaction_id", "original_language")


def custom_language_function(spark: SparkSession, folder: str) -> DataFrame:
    """Detect languages with a custom Python UDF called from SQL."""
    register_text_function(spark, "tag_language", language_of_opening_tag)
    return spark.sql(
        "SELECT interaction_id, tag_language(transcript) AS original_language FROM {calls}",
        calls=Dataset(spark, folder).table("call_transcripts"),
    )


def translate_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Translate each call into English using the glossary; English calls pass through unchanged."""
    calls = inputs.get_translated_calls(spark, folder)
    return calls.select("interaction_id", "original_language", "translated_transcript")


def score_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score each call's sentiment from -1 to 1 and count its lexicon matches."""
    calls = inputs.get_scored_calls(spark, folder)
    return calls.select("interaction_id", "sentiment", "evidence.n_matches")


def classify_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Return each call's best-matching topic and that topic's score."""
    calls = inputs.get_classified_calls(spark, folder)
    return calls.select("interaction_id", "primary_topic", "topic_score")


def classify_subtopic(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each call a topic, then one of that topic's subtopics."""
    calls = inputs.get_classified_calls(spark, folder)
    return calls.select("interaction_id", "primary_topic", "secondary_topic")


def classify_by_label_words(spark: SparkSession, folder: str) -> DataFrame:
    """Classify using terms derived from the label names, for a taxonomy without a term list."""
    data = Dataset(spark, folder)
    taxonomy_df = data.table("interaction_topics")
    translate, classifier = run_concurrently(
        spark,
        lambda: inputs.translator(data),
        lambda: TopicClassifier(
            taxonomy_df, derive_terms_from_labels(taxonomy_df, data.table("stop_words"))
        ),
    )
    calls = replace(translate, classifier=classifier)(data.calls())
    return calls.select("interaction_id", "primary_topic", "secondary_topic")


def classify_text(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a subtopic for each manually labelled call, within its reviewed topic."""
    data = Dataset(spark, folder)
    taxonomy_df = data.table("interaction_topics")
    translate, taxonomy, classify = run_concurrently(
        spark,
        lambda: inputs.translator(data),
        lambda: Taxonomy(taxonomy_df),
        lambda: TextClassifier(
            get_taxonomy_terms(taxonomy_df, data.table("label_terms")), F.col("labels")
        ),
    )
    reviewed_topics = get_reviewed_topics(data.table("call_reviews"))
    calls = data.calls().join(reviewed_topics, "interaction_id")
    calls = translate(calls.withColumnRenamed("reviewed_topic", "primary_topic"))
    predictions = classify(taxonomy.offer_subtopics(calls, "labels"))
    return predictions.select("interaction_id", "primary_topic", "label", "score")


def enrich_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full enrichment pipeline, write the processed table and return it."""
    data = Dataset(spark, folder)
    taxonomy = data.table("interaction_topics")
    return enrich_table(data.calls(), taxonomy, data, Database.temporary(spark))


def insert_select(spark: SparkSession, folder: str) -> DataFrame:
    """Append the enriched calls, without keys, to a typed table that timestamps each row."""
    data = Dataset(spark, folder)
    enrich = Enricher.from_dataset(data)
    database = Database.temporary(spark)
    return append_enriched(data.calls(), enrich, database, copied=())


def apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed into the processed calls, enriching only the calls that changed."""
    data = Dataset(spark, folder)
    calls = CurrentCalls(Enricher.from_dataset(data), Database.temporary(spark))
    calls.seed(data.calls())
    calls.merge(data.table("transcript_changes"))
    return calls.read()


def assemble_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble the chat log into one speaker-tagged transcript per conversation."""
    turns = Dataset(spark, folder).table("call_turns")
    return dialogue.assemble_transcripts(turns).drop("n_missing")


def enrich_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble the chat log, enrich each conversation and store the results."""
    data = Dataset(spark, folder)
    enrich = Enricher.from_dataset(data)
    database = Database.temporary(spark)
    return store_enriched_chats(data.table("call_turns"), enrich, database).drop(
        "transcript"
    )


def split_speaker_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Split each translated call into customer and agent turns."""
    calls = inputs.get_translated_calls(spark, folder)
    return calls.select("interaction_id", F.inline(dialogue.parse_speaker_turns()))


def speaker_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score sentiment per speaker, including the customer's opening and closing sentiment."""
    data = Dataset(spark, folder)
    enrich = Enricher.from_dataset(data, topics=False)
    return dialogue.score_speaker_sentiment(
        replace(enrich, scorer=None)(data.calls()), enrich.scorer
    )


def summarize_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each call by extracting up to three sentences from its English transcript."""
    data = Dataset(spark, folder)
    translate, stop_words = inputs.load_translator_and_stop_words(data)
    calls = summaries.summarize_texts(translate(data.calls()), stop_words)
    return calls.select("interaction_id", "n_sentences", "summary")
