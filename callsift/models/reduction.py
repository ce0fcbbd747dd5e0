"""Hierarchical LLM aggregation of text into one answer per group, within the model input limit."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.functions.replies import MAX_TOPIC_WORDS, parse_topic_list
from callsift.messages import ERROR_PREFIX
from callsift.models.client import Model, RequestResult, Request
from callsift.models.inference import run_and_materialize
from callsift.models.pieces import pack_texts
from callsift.operators.discovery import N_TOPICS
from callsift.session import register_pickle_by_value
from callsift.sources.scratch import materialize

DEFAULT_INPUT_LIMIT = 8000

# Number of partial answers per group that are merged at each level of the reduction tree.
FAN_IN = 64

_TOO_LONG_ERROR = f"{ERROR_PREFIX}the answers are too long to be combined"
_NO_COMPLETION_ERROR = f"{ERROR_PREFIX}the reply holds no completion"


def aggregate_text(
    rows: DataFrame,
    keys: Sequence[str],
    model: Model,
    instruction: str,
    input_limit: int = DEFAULT_INPUT_LIMIT,
    text: str = "translated_transcript",
) -> DataFrame:
    """Return one ``answer`` to the instruction per group, with ``n_calls`` and ``error``.

    This is a tree reduction. Each task first reduces its partition to one partial answer per group,
    so raw texts are never shuffled by group key and a skewed group stays distributed like the
    input. Each subsequent level merges the answers of ``FAN_IN`` tasks and is materialized.

    Partial answers are fed back to the model, so the instruction should work for both raw text and
    answers, and an answer must stay under half the input limit. If a request fails permanently,
    its group gets the error and a null answer, since an incomplete answer would be misleading.
    """
    register_pickle_by_value()
    branch_keys = [*keys, "branch"]

    def reduce_branches(df: DataFrame, first_task: int = 0) -> DataFrame:
        reducer = _Reducer(branch_keys, model, instruction, input_limit, first_task)
        return df.sortWithinPartitions(*branch_keys).mapInArrow(
            reducer, df.schema.toNullable()
        )

    leaves = rows.select(
        *keys,
        F.lit(None).cast("int").alias("branch"),
        F.col(text).alias("answer"),
        F.lit(1).cast("bigint").alias("n_calls"),
        F.lit(None).cast("string").alias("error"),
    )
    answers = run_and_materialize(leaves, model, reduce_branches)
    n_tasks = model.concurrency or rows.sparkSession.sparkContext.defaultParallelism
    while answers.agg(F.max("branch")).first()[0]:
        parents = answers.withColumn(
            "branch", F.floor(F.col("branch") / FAN_IN).cast("int")
        )
        answers = materialize(
            reduce_branches(parents.repartition(n_tasks, *branch_keys)), "answers"
        )
    return answers.select(*keys, "n_calls", "answer", "error")


def require_no_errors(answers: DataFrame) -> DataFrame:
    """Drop the ``error`` column of :func:`aggregate_text`, raising if any group has an error."""
    failed_row = answers.filter(F.col("error").isNotNull()).select("error").first()
    if failed_row:
        raise RuntimeError(failed_row.error)
    return answers.drop("error")


def extract_topics(
    calls: DataFrame,
    model: Model,
    n_topics: int = N_TOPICS,
    max_words: int = MAX_TOPIC_WORDS,
    input_limit: int = DEFAULT_INPUT_LIMIT,
) -> DataFrame:
    """Use the model to extract topics from all translated ``calls``, as ``(rank, topic)``."""
    instruction = (
        "The text holds support calls, or lists of topics drawn from such calls. Name the "
        f"{n_topics} topics that cover them best, each in at most {max_words} words. "
        "Reply with a numbered list and nothing else."
    )
    reduced = require_no_errors(
        aggregate_text(calls, [], model, instruction, input_limit)
    )
    topics = F.slice(parse_topic_list(F.col("answer"), max_words), 1, n_topics)
    exploded = reduced.select(F.posexplode(topics).alias("position", "topic"))
    return exploded.select((F.col("position") + 1).alias("rank"), "topic")


class _Reducer:
    """Reduces a partition sorted by ``keys`` to one row per key.

    Only one Arrow batch is held in memory at a time. The last key's answer is carried over to the
    next batch. Rows with a null ``branch`` are assigned to the current task's branch.
    """

    def __init__(
        self,
        keys: Sequence[str],
        model: Model,
        instruction: str,
        limit: int,
        first_task: int,
    ):
        self._key = itemgetter(*keys)
        self._model = model
        self._instruction = instruction
        self._limit = limit
        self._first_task = first_task
        self._client = None

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover, schema = [], None
        for batch in batches:
            rows, schema = carryover + batch.to_pylist(), batch.schema
            merged = self._merge([list(group) for _, group in groupby(rows, self._key)])
            carryover = merged[-1:]
            yield self._as_batch(merged[:-1], schema)
        if carryover:
            yield self._as_batch(carryover, schema)

    def _merge(self, groups: list[list[dict]]) -> list[dict]:
        """Reduce all groups together, so that small groups can share model request batches."""
        merged, pending = [], {}
        for group_id, rows in enumerate(groups):
            error = next((row["error"] for row in rows if row["error"]), None)
            n_calls = sum(row["n_calls"] for row in rows)
            merged.append(rows[0] | {"n_calls": n_calls, "error": error})
            if len(rows) > 1 or rows[0]["branch"] is None:
                merged[group_id]["answer"] = None
                pending[group_id] = [
                    row["answer"] for row in rows if row["answer"] is not None
                ]

        while inputs := [
            (group_id, text)
            for group_id, texts in pending.items()
            if not merged[group_id]["error"]
            for text in pack_texts(texts, self._limit)
        ]:
            group_ids, texts = zip(*inputs)
            n_inputs, pending = Counter(group_ids), defaultdict(list)
            for group_id, result in zip(group_ids, map(self._read, self._send(texts))):
                if result.error:
                    merged[group_id]["error"] = result.error
                elif n_inputs[group_id] == 1:
                    merged[group_id]["answer"] = result.reply
                elif 2 * len(result.reply) >= self._limit:
                    merged[group_id]["error"] = _TOO_LONG_ERROR
                else:
                    pending[group_id].append(result.reply)
        return merged

    def _as_batch(self, rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
        task_branch = {"branch": self._first_task + TaskContext.get().partitionId()}
        output_rows = [
            row | task_branch if row["branch"] is None else row for row in rows
        ]
        return pa.RecordBatch.from_pylist(output_rows, schema)

    def _send(self, inputs: Sequence[str]) -> list[RequestResult]:
        self._client = self._client or self._model.connect()
        system_message = {"role": "system", "content": self._instruction}
        requests = [
            Request(
                "complete", text, [system_message, {"role": "user", "content": text}]
            )
            for text in inputs
        ]
        return self._model.send(self._client, requests)

    @staticmethod
    def _read(result: RequestResult) -> RequestResult:
        if result.error:
            return result
        try:
            answer = json.loads(result.reply)["choices"][0]["messages"]
        except (ValueError, LookupError, TypeError):
            answer = None
        if isinstance(answer, str):
            return result._replace(reply=answer)
        return result._replace(reply=None, error=_NO_COMPLETION_ERROR)
