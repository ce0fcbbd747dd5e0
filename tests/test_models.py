"""Test inference through a model client. All calls, replies and credentials are synthetic."""

import io
import json
import re
import threading
import urllib.request
from collections import Counter
from contextlib import redirect_stdout
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import AccumulatorParam, TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from callsift.functions.requests import CLASSIFICATION_TASK
from callsift.models import inference, offline, reduction
from callsift.models.answers import ResponseCache
from callsift.models.chat import HttpChat, create_chat_client
from callsift.models.client import (
    Model,
    Request,
    format_completion_response,
    create_sequential_client,
)
from callsift.models.configured import MODEL_CONFIG_KEY
from callsift.models.pieces import chunk_text, pack_texts
from callsift.plans.flows import enrich_resumably, retry_failed
from callsift.queries import models as queries
from callsift.sources import numbered
from callsift.sources.dataset import Dataset
from callsift.sources.folders import CODEC_SETTING
from callsift.streaming.enrichment import IncrementalEnrichment
from tests.samples import WORD_LISTS, make_call
from tests.support import bag, collect_by_key, land_file, split_words, write_dataset


def make_model(handler, **limits):
    client = create_sequential_client(lambda model, request: handler(request))
    return Model(lambda: client, "test", backoff_seconds=0, **limits)


ECHO = make_model(lambda request: format_completion_response(request.text))


class ListAccumulatorParam(AccumulatorParam):
    def zero(self, value):
        return []

    def addInPlace(self, first, second):
        return first + second


def spy_on_model(spark, model):
    """Return a wrapped model and an accumulator of the ``(task, requests)`` batches sent to it."""
    log = spark.sparkContext.accumulator([], ListAccumulatorParam())

    def client(name, requests):
        task = TaskContext.get().stageId(), TaskContext.get().partitionId()
        log.add([(task, [vars(request) for request in requests])])
        return model.connect()(name, requests)

    return replace(model, connect=lambda: client), log


def get_sent_requests(log):
    return [request for _, batch in log.value for request in batch]


TEXT_COLUMNS = {"transcript", "translated_transcript", "request"}


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Record the columns in the hash shuffles of each write, with auto-broadcast disabled."""
    shuffled_cols = set()
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        with redirect_stdout(io.StringIO()) as plan:
            df.explain("formatted")
        for exchange_input in re.findall(
            r"Exchange\nInput (.*)\nArguments: hash", plan.getvalue()
        ):
            shuffled_cols.update(re.findall(r"(\w+)#", exchange_input))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield shuffled_cols
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_retries_only_failed_requests_up_to_max_attempts():
    model = offline.uppercase_model()
    requests = [Request("complete", text) for text in ("ab", "x", "x", "")]
    assert model.send(model.connect(), [*requests, None]) == [
        (format_completion_response("AB"), 1, None),
        (format_completion_response("X"), 2, None),
        (format_completion_response("X"), 2, None),
        (None, 3, "Error processing transcripts: refused"),
        (None, 0, None),
    ]


def test_failing_request_is_isolated_from_its_batch():
    def client(name, requests):
        return [str(1 / len(request.text)) for request in requests]

    outcomes = ECHO.send(
        client, [Request("sentiment", text) for text in ("a", "", "ab")]
    )
    assert [outcome.reply for outcome in outcomes] == ["1.0", None, "0.5"]
    assert [outcome.attempts for outcome in outcomes] == [1, 3, 1]


def test_limits_must_be_positive():
    with pytest.raises(ValueError, match="at least 1"):
        replace(ECHO, batch_size=0)


def test_sends_each_text_once_within_batch_and_concurrency_limits(spark, frame):
    limited_model = replace(
        ECHO, batch_size=7, concurrency=2, rows_per_task=16, options={"top_p": 0.5}
    )
    model, log = spy_on_model(spark, limited_model)
    df = frame("text STRING", [(f"text {n}",) for n in range(60)] + [(None,)]).coalesce(
        1
    )
    completed_df = inference.complete(df, F.col("text"), model)
    assert completed_df.filter("completion = text").count() == 60
    assert completed_df.filter("attempts = 0").count() == 1
    assert Counter(request["text"] for request in get_sent_requests(log)) == {
        f"text {n}": 1 for n in range(60)
    }
    assert all(
        request["options"] == {"top_p": 0.5} for request in get_sent_requests(log)
    )
    assert max(len(batch) for _, batch in log.value) == 7
    requests_per_task = Counter(task for task, batch in log.value for _ in batch)
    assert max(requests_per_task.values()) <= 16
    assert list(Counter(stage for stage, _ in requests_per_task).values()) == [2, 2]
    assert inference.complete(df.limit(0), F.col("text"), model).isEmpty()


@pytest.mark.parametrize("concurrency", [None, 2])
def test_task_retries_do_not_change_results(frame, concurrency):
    base_model = offline.longest_words_model(200, n_words=2)

    def flaky_connect():
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("every task is lost once")
        return base_model.connect()

    model = replace(
        base_model, connect=flaky_connect, concurrency=concurrency, rows_per_task=5
    )
    df = frame("text STRING", [("a" * size,) for size in range(1, 21)]).repartition(3)
    result_df = reduction.aggregate_text(df, [], model, "Be brief", 200, "text")
    assert bag(result_df) == {(20, f"{'a' * 20} {'a' * 19}", None): 1}
    assert bag(inference.complete(df, F.col("text"), model), "completion") == bag(df)


def test_enrichment_sends_only_required_requests(spark, frame, word_lists):
    model, log = spy_on_model(spark, offline.word_list_model(word_lists, faulty=True))
    refused_text = "die colis".ljust(50)
    bad_score_text = "the parcel".ljust(51)
    bad_label_text = "the good".ljust(52)
    texts = [
        "the parcel is bad",
        "colis perdu",
        refused_text,
        bad_score_text,
        bad_label_text,
        "short",
        None,
    ]
    calls_df = frame("transcript STRING", [(text,) for text in texts])
    enriched_df = inference.ModelEnricher.from_dataset(word_lists, model)(calls_df)
    output_cols = (
        "translated_transcript",
        "sentiment",
        "primary_topic",
        "secondary_topic",
    )
    assert collect_by_key(enriched_df, "transcript", *output_cols) == {
        "the parcel is bad": ("the parcel is bad", -0.5, "Shipping", "N/A"),
        "colis perdu": ("parcel lost", 0.0, "Shipping", "Lost"),
        refused_text: (None, None, None, None),
        bad_score_text: (bad_score_text, None, "Shipping", "N/A"),
        bad_label_text: (bad_label_text, 0.5, None, None),
    }
    first_attempts = Counter(
        request["task"] for request in get_sent_requests(log) if request["attempt"] == 1
    )
    assert first_attempts == {"complete": 2, "sentiment": 4, "classify": 7}
    classify_options = [
        request["options"]
        for request in get_sent_requests(log)
        if request["task"] == "classify"
    ]
    assert classify_options == [{"task_description": CLASSIFICATION_TASK}] * 7


def test_deduplicates_requests_for_identical_texts(spark, frame, word_lists):
    model, log = spy_on_model(spark, offline.word_list_model(word_lists))
    calls_df = frame(
        "transcript STRING", [("colis perdu",)] * 500 + [("the bad device",)]
    ).coalesce(1)
    enriched_df = inference.ModelEnricher.from_dataset(word_lists, model)(calls_df)
    assert bag(enriched_df, "sentiment", "secondary_topic") == {
        (0.0, "Lost"): 500,
        (-0.5, "N/A"): 1,
    }
    assert len(get_sent_requests(log)) == 4 + 3


def test_same_text_with_different_candidates_is_not_deduplicated(frame, word_lists):
    rows = [("parcel invoice", [label]) for label in ("Billing", "Shipping")]
    df = frame("text STRING, offer ARRAY<STRING>", rows).coalesce(1)
    model = offline.word_list_model(word_lists)
    labelled_df = inference.classify(df, F.col("offer"), model, text="text")
    assert bag(labelled_df, "label") == {("Billing",): 1, ("Shipping",): 1}


def test_retry_requests_only_missing_values(spark, frame, word_lists, database):
    schema = (
        "transcript STRING, original_language STRING, translated_transcript STRING, "
        "sentiment DOUBLE, primary_topic STRING, secondary_topic STRING"
    )
    complete_row = ("colis", "fr", "kept as it is", 0.9, "Billing", "N/A")
    unscored_row = ("bad parcel", "en", "bad parcel", None, "Account", "Locked")
    database.replace(
        "processed", frame(schema, [complete_row, unscored_row, ("colis perdu", "fr")])
    )
    model, log = spy_on_model(spark, offline.word_list_model(word_lists))
    enricher = inference.ModelEnricher.from_dataset(word_lists, model)
    assert set(bag(retry_failed(enricher, database, "processed"))) == {
        complete_row,
        ("bad parcel", "en", "bad parcel", -0.5, "Account", "Locked"),
        ("colis perdu", "fr", "parcel lost", 0.0, "Shipping", "Lost"),
    }
    assert len(get_sent_requests(log)) == 5


def test_response_cache_survives_outage_and_is_keyed_by_model(
    spark, frame, word_lists, database
):
    healthy_model = offline.word_list_model(word_lists)
    calls_df = frame("transcript STRING", [("colis perdu",), ("the good",)] * 3)

    def fail_on_classify(request):
        if request.task == "classify":
            raise ConnectionError("no route")
        return healthy_model.connect()(healthy_model.name, [request])[0]

    def run(model):
        model, log = spy_on_model(spark, model)
        stored_df = enrich_resumably(
            calls_df, word_lists, model, ResponseCache.of(database), database
        )
        run_counts = bag(
            stored_df, "primary_topic", "translation_run", "sentiment_run", "topic_run"
        )
        return (
            Counter(request["task"] for request in get_sent_requests(log)),
            run_counts,
        )

    with pytest.raises(RuntimeError, match="no route"):
        run(
            replace(
                make_model(fail_on_classify, max_failure_share=0),
                name=healthy_model.name,
            )
        )
    assert not database.has("processed_calls")
    expected = {("Shipping", 1, 1, 2): 3, (None, None, 1, 2): 3}
    assert run(healthy_model) == ({"classify": 3}, expected)
    assert run(healthy_model) == ({}, expected)
    assert run(replace(healthy_model, name="another"))[0].total() == 6


def test_resume_does_not_shuffle_text_columns(frame, word_lists, database, shuffled):
    model = offline.word_list_model(word_lists)
    for texts in (["colis perdu"], ["colis perdu", "the bad device"] * 2):
        calls_df = frame("transcript STRING", [(text,) for text in texts])
        stored_df = enrich_resumably(
            calls_df, word_lists, model, ResponseCache.of(database), database
        )
    assert bag(stored_df, "secondary_topic", "topic_run") == {
        ("Lost", 1): 2,
        ("N/A", 2): 2,
    }
    assert shuffled and not shuffled & TEXT_COLUMNS


def test_cache_read_by_task_includes_responses_without_task(frame, database):
    cache = ResponseCache.of(database)
    for digest, task in (("a", "complete"), ("b", "sentiment"), ("c", None)):
        cache.add(frame("digest STRING, reply STRING", [(digest, "0")]), task)
    assert set(bag(cache.read("sentiment"), "digest")) == {("b",), ("c",)}
    assert cache.read().count() == 3


def test_large_tables_use_more_buckets_and_leave_no_temp_database(spark, monkeypatch):
    monkeypatch.setattr(numbered, "BUCKETS_PER_CORE", 1)
    monkeypatch.setattr(numbered, "MAX_FILES_PER_TASK", 2)
    monkeypatch.setattr(numbered, "MAX_BUCKET_BYTES", 2000)
    cores = spark.sparkContext.defaultParallelism
    databases_before = bag(spark.sql("SHOW DATABASES"))
    texts_df = spark.range(100 * cores).selectExpr(
        "id", "sha2(string(id), 256) AS text"
    )
    numbered_df = numbered.store_with_row_numbers(texts_df)
    echo_df = numbered_df.filter("id % 2 = 0").select(
        numbered.ROW_NUMBER, F.col("text").alias("echo")
    )
    joined_df = numbered.join_on_row_number(numbered_df, echo_df, "left")
    assert joined_df.rdd.getNumPartitions() > cores
    assert bag(joined_df, F.col("text") == F.col("echo")) == {
        (True,): 50 * cores,
        (None,): 50 * cores,
    }
    assert bag(spark.sql("SHOW DATABASES")) == databases_before


def test_stream_permanently_drops_failed_translations(
    spark, tmp_path, word_lists, database
):
    model, log = spy_on_model(spark, offline.word_list_model(word_lists, faulty=True))
    land_file(
        tmp_path,
        "call_transcripts",
        [make_call(1, "colis perdu"), make_call(2, "die colis".ljust(50))],
    )
    job = IncrementalEnrichment(
        Dataset(spark, str(tmp_path)).stream("call_transcripts"),
        lambda: inference.ModelEnricher.from_dataset(
            word_lists, model, task_description=None
        ),
        database,
    )
    job.run_once().or_raise()
    sent_requests = get_sent_requests(log)
    assert job.run_once().status == "skipped"
    assert get_sent_requests(log) == sent_requests
    assert not any(request["options"] for request in sent_requests)
    assert bag(job.target.read(), "interaction_id") == {(1,): 1}


def test_failure_threshold_stops_stream_without_data_loss(
    spark, tmp_path, word_lists, database
):
    def raise_connection_error(request):
        raise ConnectionError("no route")

    def run(model):
        enricher = inference.ModelEnricher.from_dataset(word_lists, model)
        calls_stream = Dataset(spark, str(tmp_path)).stream("call_transcripts")
        job = IncrementalEnrichment(calls_stream, lambda: enricher, database)
        return job.run_once(), bag(job.target.read(), "interaction_id")

    land_file(
        tmp_path,
        "call_transcripts",
        [make_call(1, "colis perdu"), make_call(2, "die colis".ljust(50))],
    )
    result, stored_ids = run(make_model(raise_connection_error, max_failure_share=0.5))
    assert "failed on 2 of 2 rows" in result.message and not stored_ids
    recovered_model = offline.word_list_model(word_lists, faulty=True)
    result, stored_ids = run(replace(recovered_model, max_failure_share=0.5))
    assert (result.status, stored_ids) == ("ok", {(1,): 1})


@settings(database=None, deadline=None)
@given(st.lists(st.text("ab \n.é", max_size=60), max_size=5), st.integers(4, 30))
def test_chunking_and_packing_preserve_text_and_split_only_overlong_words(texts, limit):
    for text in texts:
        chunks = list(chunk_text(text, limit))
        assert "".join(chunks) == text
        chunk_words = Counter(word for chunk in chunks for word in split_words(chunk))
        expected_words = Counter(
            word for word in split_words(text) if len(word) <= limit
        )
        assert not expected_words - chunk_words
        assert all(
            len(fragment) >= limit // 2 for fragment in chunk_words - expected_words
        )
    packed_texts = list(pack_texts(texts, limit))
    assert all(len(text) <= limit for text in packed_texts)
    assert "".join(packed_texts).replace("\n", "") == "".join(texts).replace("\n", "")


def test_skewed_group_is_tree_reduced_across_tasks(spark, frame, monkeypatch):
    monkeypatch.setattr(reduction, "FAN_IN", 3)
    rows = [("hot", f"{'abcdefg'[n % 7] * (n % 11 + 1)} filler") for n in range(300)]
    rows += [
        (None, "x" * 500 + " tail " * 90 + "finishing"),
        ("mute", "123"),
        ("void", None),
    ]
    model, log = spy_on_model(spark, offline.longest_words_model(200, n_words=3))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        df = frame("key STRING, text STRING", rows).repartition(7)
        result_df = reduction.aggregate_text(
            df, ["key"], model, "Be brief", 200, "text"
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert collect_by_key(result_df, "key", "n_calls", "answer", "error") == {
        "hot": (300, " ".join(letter * 11 for letter in "abc"), None),
        None: (1, "finishing tail", None),
        "mute": (1, "", None),
        "void": (1, None, None),
    }
    assert {
        request["messages"][0]["content"] for request in get_sent_requests(log)
    } == {"Be brief"}
    assert len({task for task, batch in log.value if "filler" in batch[0]["text"]}) >= 7


def test_failed_group_returns_error_instead_of_partial_result(frame):
    def handler(request):
        return (
            "<html>"
            if "poison" in request.text
            else format_completion_response(request.text)
        )

    rows = [
        ("fine", "ok"),
        ("spoilt", "ok"),
        ("spoilt", "poison"),
        ("wordy", "many words " * 20),
    ]
    df = frame("key STRING, text STRING", rows)
    result_df = reduction.aggregate_text(
        df, ["key"], make_model(handler), "Echo", 50, "text"
    )
    assert collect_by_key(
        result_df, "key", "answer", F.substring_index("error", ": ", -1)
    ) == {
        "fine": ("ok", None),
        "spoilt": (None, "the reply holds no completion"),
        "wordy": (None, "the answers are too long to be combined"),
    }
    with pytest.raises(RuntimeError, match="Error processing transcripts"):
        reduction.require_no_errors(result_df)


def test_extract_topics_enforces_topic_and_word_limits(frame):
    reply = "Here you are:\n1. Late Parcels\n2. one two three\n3) Fees\n4. Noise"
    calls_df = frame("translated_transcript STRING", [("anything",)] * 3)
    model = make_model(lambda request: format_completion_response(reply))
    topics_df = reduction.extract_topics(calls_df, model, n_topics=2, max_words=2)
    assert collect_by_key(topics_df, "rank", "topic") == {1: "late parcels", 2: "fees"}


def test_chat_client_chunks_long_texts():
    def chat(model, messages, options):
        assert "task_description" not in options
        prompt, text = (message["content"] for message in messages)
        if "labels" in prompt:
            return ' "fees".' if "aaa" in text else "Noise"
        return (
            ("1" if "aaa" in text else "-1")
            if "mood" in prompt
            else text.upper().strip()
        )

    text = "aaaaaaaa\nbbb"
    requests = [
        Request(
            "complete",
            text,
            [{"role": "system", "content": "Shout"}, {"role": "user", "content": text}],
        ),
        Request("sentiment", text),
        Request(
            "classify",
            text,
            labels=["Fees", "Noise"],
            options={"task_description": "Pick"},
        ),
    ]
    replies = create_chat_client(chat, input_limit=10)("any", requests)
    assert replies == [
        format_completion_response(text.upper()),
        "0.5",
        '{"label": "Fees"}',
    ]


def test_chat_client_sends_requests_concurrently():
    barrier = threading.Barrier(3, timeout=10)

    def chat(model, messages, options):
        barrier.wait()
        return messages[-1]["content"]

    requests = [Request("sentiment", text) for text in ("0.5", "no number", "-1")]
    first, failed, last = create_chat_client(chat, threads=3)("any", requests)
    assert (first, type(failed), last) == ("0.5", ValueError, "-1.0")


def test_http_chat_posts_json_and_reads_first_choice(monkeypatch):
    def fake_urlopen(request, timeout):
        assert request.get_header("Authorization") == "made-up"
        response_body = {"choices": [{"message": {"content": request.data.decode()}}]}
        return io.BytesIO(json.dumps(response_body).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    messages = [{"role": "user", "content": "é"}]
    chat = HttpChat("https://example.invalid/chat", {"Authorization": "made-up"})
    reply = chat("m", messages, {"n": 1})
    assert json.loads(reply) == {"model": "m", "messages": messages, "n": 1}


def test_chat_client_runs_on_executors(frame):
    # A data URL returns its embedded content for every request, so no server is needed.
    reply = json.dumps({"choices": [{"message": {"content": "-0.25"}}]})
    chat = HttpChat(f"data:application/json,{reply}")
    model = Model(lambda: create_chat_client(chat), "any")
    scored_df = inference.score_sentiment(
        frame("text STRING", [("a",), (None,)]), model, "text"
    )
    assert collect_by_key(scored_df, "text", "sentiment") == {"a": -0.25, None: None}


def test_queries_use_model_from_session_config(spark, awkward_folder):
    spark.conf.set(MODEL_CONFIG_KEY, f"{__name__}:ECHO")
    try:
        completed_df = queries.complete_with_client(spark, awkward_folder)
    finally:
        spark.conf.unset(MODEL_CONFIG_KEY)
    calls_df = Dataset(spark, awkward_folder).table("call_transcripts")
    expected = bag(calls_df, "interaction_id", "transcript")
    assert bag(completed_df, "interaction_id", "completion") == expected


def test_retry_does_not_shuffle_text_columns(frame, word_lists, database, shuffled):
    schema = (
        "transcript STRING, original_language STRING, translated_transcript STRING, "
        "sentiment DOUBLE, primary_topic STRING, secondary_topic STRING"
    )
    database.replace("processed", frame(schema, [("colis perdu", "fr")] * 2))
    enricher = inference.ModelEnricher.from_dataset(
        word_lists, offline.word_list_model(word_lists)
    )
    retried_df = retry_failed(enricher, database, "processed")
    assert bag(retried_df) == {
        ("colis perdu", "fr", "parcel lost", 0.0, "Shipping", "Lost"): 2
    }
    assert shuffled and not shuffled & TEXT_COLUMNS


def test_hosted_model_enrichment_does_not_shuffle_text_columns(
    spark, one_call_folder, shuffled
):
    enriched_df = queries.enrich_with_hosted_models(spark, one_call_folder)
    assert bag(enriched_df, "translated_transcript", "secondary_topic") == {
        ("parcel lost", "Lost"): 1
    }
    assert shuffled and not shuffled & TEXT_COLUMNS


@pytest.fixture
def one_call_folder(spark, tmp_path):
    return write_dataset(
        tmp_path, WORD_LISTS | {"call_transcripts": [make_call(1, "colis perdu")]}
    )


def test_client_enrichment_does_not_shuffle_text_columns(
    spark, one_call_folder, shuffled
):
    enriched_df = queries.enrich_with_client(spark, one_call_folder)
    assert bag(enriched_df) == {
        (1, "colis perdu", "unknown", "parcel lost", 0.0, "Shipping", "Lost"): 1
    }
    assert shuffled and not shuffled & TEXT_COLUMNS


def test_streaming_enrichment_does_not_shuffle_text_columns(
    spark, one_call_folder, shuffled
):
    enriched_df = queries.enrich_incremental_with_client(spark, one_call_folder)
    assert bag(enriched_df, "source_transcript", "secondary_topic") == {
        ("colis perdu", "Lost"): 1
    }
    assert shuffled and not shuffled & TEXT_COLUMNS


@pytest.fixture
def joined_answers(spark, monkeypatch):
    """Record the number of cached responses in each join with the requests."""
    df_class = type(spark.range(0))
    counts, original_join = [], df_class.join

    def spy_join(df, other, *args, **kwargs):
        if "reply" in other.columns:
            counts.append(other.count())
        return original_join(df, other, *args, **kwargs)

    monkeypatch.setattr(df_class, "join", spy_join)
    return counts


@pytest.fixture
def long_history(spark, database):
    """Return a response cache with many entries that match no request."""
    cache = ResponseCache.of(database)
    cache.add(
        spark.range(100).selectExpr("sha2(string(id), 256) AS digest", "'0' AS reply")
    )
    return cache


def test_retry_joins_only_matching_cached_responses(
    spark, frame, word_lists, database, long_history, joined_answers
):
    model, log = spy_on_model(spark, offline.word_list_model(word_lists))
    calls_df = frame(
        "transcript STRING, original_language STRING", [("colis perdu", "fr")] * 2
    )
    inference.translate(calls_df, model, long_history)
    null_cols = {
        name: F.lit(None).cast("string") for name in inference.ENRICHMENT_COLUMNS
    }
    null_cols["sentiment"] = F.lit(None).cast("double")
    database.replace("processed", calls_df.withColumns(null_cols))
    enricher = inference.ModelEnricher.from_dataset(
        word_lists, model, answers=long_history
    )
    retried_df = retry_failed(enricher, database, "processed")
    assert bag(retried_df) == {
        ("colis perdu", "fr", "parcel lost", 0.0, "Shipping", "Lost"): 2
    }
    assert len(get_sent_requests(log)) == 4
    assert max(joined_answers) == 1


def test_bucket_count_is_based_on_in_memory_size(spark, monkeypatch):
    max_bytes = 100_000
    monkeypatch.setattr(numbered, "MAX_BUCKET_BYTES", max_bytes)
    monkeypatch.setattr(numbered, "MAX_HASHED_BUCKET_BYTES", max_bytes // 4)
    cores = spark.sparkContext.defaultParallelism
    duplicates_df = spark.range(0, 600 * cores, 1, 1).select(
        F.repeat(F.lit("a"), 1000).alias("text")
    )
    numbered_df = numbered.store_with_row_numbers(duplicates_df)
    joined_df = numbered.join_on_row_number(
        numbered_df, numbered_df.withColumnRenamed("text", "echo"), "left"
    )
    bucket_sizes_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.sum(F.length("echo"))
    )
    sizes = [size for _, size in bucket_sizes_df.collect()]
    assert sum(sizes) == 600_000 * cores
    assert max(sizes) < 1.5 * max_bytes
    with redirect_stdout(io.StringIO()) as plan:
        joined_df.explain()
    assert "ShuffledHashJoin" not in plan.getvalue()


def get_file_codecs(df):
    return {path.split(".")[-2] for path in df.inputFiles()}


def test_replies_and_processed_calls_use_zstd_compression(
    spark, frame, one_call_folder
):
    assert get_file_codecs(queries.enrich_with_client(spark, one_call_folder)) == {
        "zstd"
    }
    texts_df = frame("text STRING", [("a",)])
    for model in (ECHO, replace(ECHO, concurrency=1)):
        assert get_file_codecs(inference.complete(texts_df, F.col("text"), model)) == {
            "zstd"
        }


def test_table_write_respects_user_configured_codec(spark, database):
    spark.conf.set(CODEC_SETTING, "snappy")
    try:
        assert get_file_codecs(database.replace("processed", spark.range(1))) == {
            "snappy"
        }
    finally:
        spark.conf.unset(CODEC_SETTING)


def test_micro_batch_uses_zstd_and_joins_only_matching_cached_responses(
    spark, one_call_folder, word_lists, database, long_history, joined_answers
):
    model = offline.word_list_model(word_lists)
    enricher = inference.ModelEnricher.from_dataset(
        word_lists, model, answers=long_history
    )
    calls_stream = Dataset(spark, one_call_folder).stream("call_transcripts")
    job = IncrementalEnrichment(calls_stream, lambda: enricher, database)
    job.run_once().or_raise()
    stored_df = job.target.read()
    assert bag(stored_df, "translated_transcript", "secondary_topic") == {
        ("parcel lost", "Lost"): 1
    }
    assert get_file_codecs(stored_df) == {"zstd"}
    assert max(joined_answers) == 1
