"""Row-level model inference: completion, translation, sentiment and classification.

Translation, sentiment and classification fill only the nulls if their output column already exists.
They deduplicate requests and skip those already in the ``answers`` cache.
They also add a column ending in ``_run`` with the number of the run that produced each response.
Input rows are materialized once; only digests, row numbers and responses are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions import replies, requests
from callsift.functions.arrays import let
from callsift.functions.scores import SCORE_PLACES
from callsift.functions.text import is_long_enough
from callsift.models.answers import ResponseCache, digest_join_key, request_digest
from callsift.models.client import Model, Request
from callsift.operators.language import LanguageDetector, needs_translation
from callsift.operators.taxonomy import Taxonomy
from callsift.session import register_pickle_by_value, run_concurrently
from callsift.sources.dataset import Dataset
from callsift.sources.folders import get_text_codec
from callsift.sources.numbered import (
    ROW_NUMBER,
    join_on_row_number,
    store_with_row_numbers,
)
from callsift.sources.scratch import materialize, scratch_folder, scratch_scope

ENRICHMENT_COLUMNS = (
    "translated_transcript",
    "sentiment",
    "primary_topic",
    "secondary_topic",
)

_RESULT_SCHEMA = "reply STRING, attempts INT, error STRING"


def run_and_materialize(
    df: DataFrame, model: Model, inference_fn: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Run ``inference_fn`` within the model's concurrency limit and materialize the result.

    Simply coalescing a large table to that many partitions would put days of paid requests in each
    task. Instead, rows are processed in waves of short tasks, and each wave is written before the
    next starts. ``inference_fn`` receives a wave's rows and the number of tasks in earlier waves.
    """
    spark = df.sparkSession
    codec = get_text_codec(spark)
    if not model.concurrency:
        return materialize(inference_fn(df, 0), "answers", codec)
    output_path = scratch_folder(spark, "answers").path
    with scratch_scope(spark):
        staging_path = scratch_folder(spark, "questions").path
        writer = df.write.option("maxRecordsPerFile", model.rows_per_task)
        writer.parquet(staging_path, compression=codec)
        reader = spark.read.schema(df.schema)
        files = [unquote(uri) for uri in reader.parquet(staging_path).inputFiles()]
        for offset in range(0, len(files), model.concurrency):
            wave_df = reader.parquet(*files[offset : offset + model.concurrency])
            results_df = inference_fn(wave_df.repartition(model.concurrency), offset)
            results_df.write.parquet(output_path, "append", compression=codec)
    return spark.read.parquet(output_path)


def send_requests(df: DataFrame, request: Column, model: Model) -> DataFrame:
    """Eagerly send each row's non-null ``request``, and add ``reply``, ``attempts`` and ``error``.

    Responses cost money and may be nondeterministic, so they are materialized immediately. Later
    filters, actions or executor loss never resend requests. Only requests are serialized to Python.
    """
    results_df = _send(df, request, model, df.columns)
    _check_failure_rate(results_df, model.max_failure_share)
    return results_df


def _send(
    df: DataFrame, request: Column, model: Model, passthrough_cols: list[str]
) -> DataFrame:
    """Send each row's request and materialize the result along with ``passthrough_cols``."""

    def send_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct(
            {"reply": pa.string(), "attempts": pa.int32(), "error": pa.string()}
        )
        client = None
        for batch in batches:
            if client is None and batch.null_count < len(batch):
                client = model.connect()
            parsed_requests = [
                fields and _to_request(fields) for fields in batch.to_pylist()
            ]
            yield pa.array(model.send(client, parsed_requests), result_type)

    register_pickle_by_value()
    result = F.arrow_udf(send_batches, _RESULT_SCHEMA).asNondeterministic()(request)
    results_df = run_and_materialize(
        df,
        model,
        lambda wave_df, _: wave_df.select(*passthrough_cols, result.alias("_got")),
    )
    return results_df.select(*passthrough_cols, "_got.*")


def complete(
    df: DataFrame, text: Column, model: Model, instruction: str | None = None
) -> DataFrame:
    """Add the chat ``completion`` of each non-null text, with ``attempts`` and ``error``."""
    results_df = send_requests(
        df, requests.build_chat_request(text, instruction), model
    )
    completion = replies.extract_json_text(F.col("reply"), replies.COMPLETION_PATH)
    return results_df.withColumn("completion", completion).drop("reply")


def translate(
    df: DataFrame, model: Model, answers: ResponseCache | None = None
) -> DataFrame:
    """Add ``translated_transcript``; null if the model failed. English is never sent."""
    request = requests.build_translation_request(
        F.when(needs_translation(), F.col("transcript"))
    )
    translation = replies.extract_json_text(F.col("reply"), replies.COMPLETION_PATH)
    english_text = F.when(needs_translation(), F.col("_answer")).otherwise(
        F.col("transcript")
    )
    inference_task = _InferenceTask(
        "complete", request, translation, translation.isNotNull()
    )
    return _fill_from_cache_or_model(
        df, "translated_transcript", english_text, inference_task, model, answers
    )


def score_sentiment(
    df: DataFrame,
    model: Model,
    text: str = "translated_transcript",
    answers: ResponseCache | None = None,
) -> DataFrame:
    """Add ``sentiment`` to four decimal places; null unless the model returns a number in [-1, 1]."""
    score = replies.parse_score(F.col("reply"), SCORE_PLACES).cast("double")
    request = requests.build_sentiment_request(F.col(text))
    inference_task = _InferenceTask("sentiment", request, score, score.isNotNull())
    return _fill_from_cache_or_model(
        df, "sentiment", F.col("_answer"), inference_task, model, answers
    )


def classify(
    df: DataFrame,
    candidates: Column,
    model: Model,
    output_col: str = "label",
    task_description: str | None = None,
    text: str = "translated_transcript",
    answers: ResponseCache | None = None,
) -> DataFrame:
    """Add the candidate label the model chose, or null. Rows without candidates are not sent."""
    input_text = F.when(F.array_size(candidates) > 0, F.col(text))
    request = requests.build_classification_request(
        input_text, candidates, task_description
    )
    predicted_label = replies.extract_json_text(F.col("reply"), replies.LABEL_PATH)
    matched_label = replies.match_candidate_label(F.col("_answer"), candidates)
    # A null label is a valid response and is cached. A hallucinated label is not cached, so that
    # a later run retries it.
    is_candidate = let(
        predicted_label,
        lambda label: replies.match_candidate_label(label, F.col("labels")).isNotNull(),
    )
    is_cacheable = replies.is_json(F.col("reply")) & (
        predicted_label.isNull() | is_candidate
    )
    inference_task = _InferenceTask(
        "classify", request, predicted_label, is_cacheable, {"labels": candidates}
    )
    return _fill_from_cache_or_model(
        df, output_col, matched_label, inference_task, model, answers
    )


@dataclass(frozen=True)
class ModelEnricher:
    """Enriches calls using a model: three requests per English call, four for other languages.

    It is a drop-in replacement for ``Enricher``. Calls whose requests fail are kept with null
    results. If ``answers`` is set, later runs reuse a run's cached responses, even if it fails.
    """

    detector: Callable[[DataFrame], DataFrame]
    taxonomy: Taxonomy
    model: Model
    task_description: str | None = requests.CLASSIFICATION_TASK
    answers: ResponseCache | None = None

    @classmethod
    def from_dataset(
        cls,
        data: Dataset,
        model: Model,
        task_description: str | None = requests.CLASSIFICATION_TASK,
        taxonomy: DataFrame | None = None,
        answers: ResponseCache | None = None,
    ) -> ModelEnricher:
        """Build an enricher from a dataset's language profiles and, by default, its taxonomy."""
        taxonomy_df = data.table("interaction_topics") if taxonomy is None else taxonomy
        detector, topic_taxonomy = run_concurrently(
            data.spark,
            lambda: LanguageDetector(data.table("language_profiles")),
            lambda: Taxonomy(taxonomy_df),
        )
        return cls(detector, topic_taxonomy, model, task_description, answers)

    def __call__(self, calls: DataFrame) -> DataFrame:
        return self.fill_gaps(
            self.detector(calls.drop(*ENRICHMENT_COLUMNS).filter(is_long_enough()))
        )

    def fill_gaps(self, df: DataFrame) -> DataFrame:
        """Backfill only the missing enrichment values of calls whose language is already known."""
        df = translate(store_with_row_numbers(df), self.model, self.answers)
        df = score_sentiment(df, self.model, answers=self.answers)
        df = self._choose(self.taxonomy.offer_topics(df, "_labels"), "primary_topic")
        df = self._choose(
            self.taxonomy.offer_subtopics(df, "_labels"), "secondary_topic"
        )
        return df.drop(ROW_NUMBER)

    def _choose(self, df: DataFrame, output_col: str) -> DataFrame:
        candidates = F.col("_labels")
        description = self.task_description
        return classify(
            df, candidates, self.model, output_col, description, answers=self.answers
        ).drop("_labels")


def estimate_model_usage(calls: DataFrame) -> DataFrame:
    """Estimate :class:`ModelEnricher` request volume per language from glossary translations."""
    base_requests_per_call = 3
    english_length = F.length("translated_transcript").cast("bigint")
    source_length = F.when(needs_translation(), F.length("transcript")).otherwise(0)
    return calls.groupBy("original_language").agg(
        F.count("*").alias("n_calls"),
        (F.count("*") * base_requests_per_call + F.count_if(needs_translation())).alias(
            "n_requests"
        ),
        F.sum(english_length * base_requests_per_call + source_length).alias(
            "chars_sent"
        ),
        F.max(F.greatest(english_length, source_length)).alias("longest_text"),
    )


def _check_failure_rate(results_df: DataFrame, max_failure_rate: float) -> None:
    if max_failure_rate == 1:
        return
    totals_df = results_df.agg(
        F.count_if(F.col("attempts") > 0), F.count("error"), F.min("error")
    )
    n_sent, n_failed, sample_error = totals_df.first()
    if n_failed > max_failure_rate * n_sent:
        raise RuntimeError(
            f"the model failed on {n_failed} of {n_sent} rows ({sample_error})"
        )


def _to_request(fields: dict) -> Request:
    text = fields["text"] if "text" in fields else fields["messages"][-1]["content"]
    return Request(**{**fields, "text": text, "options": json.loads(fields["options"])})


@dataclass(frozen=True)
class _InferenceTask:
    """Expressions that build a ``task``'s ``request`` and parse the ``answer`` from its ``reply``.

    A response is cached only if the ``settles`` predicate holds, which may use ``context`` columns.
    """

    task: str
    request: Column
    answer: Column
    settles: Column
    context: dict[str, Column] = field(default_factory=dict)


def _fill_from_cache_or_model(
    df: DataFrame,
    output_col: str,
    value: Column,
    inference_task: _InferenceTask,
    model: Model,
    answers: ResponseCache | None,
) -> DataFrame:
    """Set ``output_col`` to ``value``, an expression over each row's cached ``_answer``.

    Cache misses are first deduplicated and sent to the model, and valid responses are cached.
    """
    if ROW_NUMBER not in df.columns:
        return _fill_from_cache_or_model(
            store_with_row_numbers(df),
            output_col,
            value,
            inference_task,
            model,
            answers,
        ).drop(ROW_NUMBER)
    answers = answers or ResponseCache(scratch_folder(df.sparkSession, "answers"))
    request = inference_task.request
    run_col = f"{output_col}_run"
    if output_col in df.columns:
        request = F.when(F.col(output_col).isNull(), request)
        value = F.coalesce(output_col, value)
    digest = request_digest(request, model)
    keys_df = df.filter(request.isNotNull()).select(
        ROW_NUMBER, digest_join_key(digest).alias("key")
    )
    materialized_keys_df = materialize(keys_df, "wanted")
    read_cache = answers.reader_for(materialized_keys_df, inference_task.task)

    distinct_keys_df = materialized_keys_df.groupBy("key").agg(
        F.min(ROW_NUMBER).alias(ROW_NUMBER)
    )
    cache_misses_df = join_on_row_number(
        df, distinct_keys_df.join(read_cache(), "key", "left_anti").select(ROW_NUMBER)
    )
    request_cols = {
        "digest": F.unhex(digest),
        "request": request,
        **inference_task.context,
    }
    requests_df = cache_misses_df.select(*request_cols.values()).toDF(*request_cols)
    results_df = _send(
        requests_df, F.col("request"), model, ["digest", *inference_task.context]
    )
    cacheable_df = results_df.filter(inference_task.settles).withColumn(
        "digest", F.lower(F.hex("digest"))
    )
    answers.add(cacheable_df, inference_task.task)
    _check_failure_rate(results_df, model.max_failure_share)

    responses_df = materialized_keys_df.join(read_cache(), "key").select(
        ROW_NUMBER, inference_task.answer.alias("_answer"), F.col("run").alias(run_col)
    )
    joined_df = join_on_row_number(df.drop(run_col), responses_df, "left").withColumn(
        "_answer", value
    )
    return (
        joined_df.drop(output_col)
        .withColumn(output_col, F.col("_answer"))
        .drop("_answer")
    )
