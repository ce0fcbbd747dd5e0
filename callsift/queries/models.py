"""Language model queries: request building, usage estimates, inference and response parsing.

Inference queries use the model configured in ``spark.callsift.model``. If it is unset, they
fall back to an offline stub, whose output is only useful as a smoke test of the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions import requests
from callsift.models import inference, offline, reduction
from callsift.models.answers import ResponseCache
from callsift.models.client import Model
from callsift.models.configured import get_model_or_fallback
from callsift.models.reduction import DEFAULT_INPUT_LIMIT
from callsift.operators import replies
from callsift.operators.language import needs_translation
from callsift.operators.sampling import sample_calls
from callsift.plans.enrichment import Enricher, store_enriched
from callsift.queries import inputs
from callsift.sources.catalog import Database
from callsift.sources.dataset import Dataset
from callsift.streaming.enrichment import IncrementalEnrichment

SUMMARY_INSTRUCTION = (
    "The text holds support calls, or summaries of such calls. Summarise what the customers "
    "complain about in at most 100 words."
)


def build_translation_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build the translation request messages for each non-English call."""
    non_english_calls = inputs.get_calls_with_language(spark, folder).filter(
        needs_translation()
    )
    with_requests = non_english_calls.withColumn(
        "request", requests.build_translation_request(F.col("transcript"))
    )
    messages = with_requests.select(
        "*", F.posexplode("request.messages").alias("message_no", "message")
    )
    return messages.select(
        "interaction_id", "message_no", "message.*", "request.options"
    )


def build_classifier_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build each call's topic and subtopic classification requests, with their candidate labels."""
    data = Dataset(spark, folder)
    classify = Enricher.from_dataset(data, sentiment=False)
    taxonomy = classify.classifier.taxonomy
    calls = taxonomy.offer_topics(classify(data.calls()), "topic")
    stages = taxonomy.offer_subtopics(calls, "subtopic").unpivot(
        ["interaction_id", "translated_transcript"],
        ["topic", "subtopic"],
        "stage",
        "labels",
    )
    request = requests.build_classification_request(
        F.col("translated_transcript"), F.col("labels"), requests.CLASSIFICATION_TASK
    )
    return stages.select(
        "interaction_id",
        "stage",
        request["text"].alias("input_text"),
        F.size(request["labels"]).alias("n_labels"),
        F.array_join(request["labels"], "|").alias("labels"),
        F.get_json_object(request["options"], "$.task_description").alias(
            "task_description"
        ),
    )


def model_call_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the request and character counts of model-based enrichment, per language."""
    return inference.estimate_model_usage(inputs.get_translated_calls(spark, folder))


def complete_with_client(spark: SparkSession, folder: str) -> DataFrame:
    """Send every transcript to a model, with bounded retries and per-row error reporting."""
    model = get_model_or_fallback(spark, lambda: offline.uppercase_model())
    calls = Dataset(spark, folder).calls().select("interaction_id", "transcript")
    completions = inference.complete(calls, F.col("transcript"), model)
    return completions.select("interaction_id", "completion", "attempts", "error")


def enrich_with_client(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich calls with a model and store the result, keeping calls whose requests fail."""
    data = Dataset(spark, folder)
    model = get_model_or_fallback(
        spark, lambda: offline.word_list_model(data, faulty=True)
    )
    database = Database.temporary(spark)
    enrich = inference.ModelEnricher.from_dataset(
        data, model, answers=ResponseCache.of(database)
    )
    return store_enriched(data.calls(), enrich, database, copied=["interaction_id"])


def enrich_incremental_with_client(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich a stream of calls with a model, dropping calls whose translation fails."""
    data = Dataset(spark, folder)
    model = get_model_or_fallback(
        spark, lambda: offline.word_list_model(data, faulty=True)
    )
    database = Database.temporary(spark)
    response_cache = ResponseCache.of(database)
    job = IncrementalEnrichment(
        data.stream("call_transcripts"),
        lambda: inference.ModelEnricher.from_dataset(
            data, model, None, answers=response_cache
        ),
        database,
        copied=["interaction_id"],
    )
    job.run_once().or_raise()
    return job.target.read().drop("batch_id")


def enrich_with_hosted_models(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full processed table with a chat model, splitting long transcripts into chunks."""
    data = Dataset(spark, folder)
    model = get_model_or_fallback(
        spark, lambda: offline.word_list_chat_model(data, DEFAULT_INPUT_LIMIT)
    )
    database = Database.temporary(spark)
    enrich = inference.ModelEnricher.from_dataset(
        data, model, answers=ResponseCache.of(database)
    )
    return _with_model_name(store_enriched(data.calls(), enrich, database), model)


def aggregate_text_with_client(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce each product's calls to a single response, within the model's input limit."""
    model = get_model_or_fallback(
        spark, lambda: offline.longest_words_model(DEFAULT_INPUT_LIMIT)
    )
    calls = inputs.get_translated_calls(spark, folder)
    instruction = (
        "Reply with the eight longest distinct words of the text, longest first."
    )
    responses = reduction.aggregate_text(calls, ["product"], model, instruction)
    return reduction.require_no_errors(responses)


def discover_topics_with_model(spark: SparkSession, folder: str) -> DataFrame:
    """Use a model to extract eight topics of at most five words from a sample of the calls."""
    data = Dataset(spark, folder)
    model = get_model_or_fallback(spark, lambda: offline.key_phrase_model(data))
    sample = inputs.translator(data)(sample_calls(data.calls()))
    return _with_model_name(reduction.extract_topics(sample, model), model)


def summarize_with_model(
    spark: SparkSession, folder: str, instruction: str = SUMMARY_INSTRUCTION
) -> DataFrame:
    """Summarise each topic's calls with a model, following a free-form instruction."""
    model = get_model_or_fallback(
        spark, lambda: offline.key_phrase_model(Dataset(spark, folder))
    )
    calls = inputs.get_classified_calls(spark, folder)
    return _with_model_name(
        reduction.aggregate_text(calls, ["primary_topic"], model, instruction), model
    )


def extract_completions(spark: SparkSession, folder: str) -> DataFrame:
    """Parse translations from the raw response log, handling retries and malformed JSON."""
    return replies.parse_completions(Dataset(spark, folder).table("model_replies"))


def extract_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Parse labels from the raw response log and validate them against the taxonomy."""
    data = Dataset(spark, folder)
    return replies.labels(data.table("model_replies"), data.table("interaction_topics"))


def extract_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Parse two-decimal scores from the raw response log, accepting only numbers in [-1, 1]."""
    return replies.scores(Dataset(spark, folder).table("model_replies"))


def _with_model_name(rows: DataFrame, model: Model) -> DataFrame:
    """Add the model name to every row, so that stub output is not mistaken for real output."""
    return rows.withColumn("answered_by", F.lit(model.name))
