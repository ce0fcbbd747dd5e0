"""Builders for language model request structs. Null text yields a null request."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default prompts for translation and classification.
TRANSLATION_INSTRUCTION = "Translate the transcript into English, maintaining the structure of the conversation."
CLASSIFICATION_TASK = "Return a classification of the topic of the customer interaction identified in the transcript"


def build_chat_request(
    text: Column, system_prompt: str | None = None, options: Mapping | None = None
) -> Column:
    """Build a ``(task, messages, options)`` request with ``text`` as the user message."""
    system_turns = [("system", F.lit(system_prompt))] if system_prompt else []
    messages = [
        F.struct(F.lit(role).alias("role"), content.alias("content"))
        for role, content in [*system_turns, ("user", text)]
    ]
    return _build_request(
        "complete", text, options, F.array(*messages).alias("messages")
    )


def build_translation_request(text: Column) -> Column:
    """Build a chat request to translate into English. The model detects the source language."""
    return build_chat_request(text, TRANSLATION_INSTRUCTION)


def build_sentiment_request(text: Column) -> Column:
    """Build a ``(task, text, options)`` request for a sentiment score in [-1, 1]."""
    return _build_request("sentiment", text, None, text.alias("text"))


def build_classification_request(
    text: Column, labels: Column, task_description: str | None = None
) -> Column:
    """Build a ``(task, text, labels, options)`` request to assign one of ``labels``."""
    options = {"task_description": task_description} if task_description else None
    return _build_request(
        "classify", text, options, text.alias("text"), labels.alias("labels")
    )


def _build_request(
    task: str, text: Column, options: Mapping | None, *fields: Column
) -> Column:
    options_json = F.lit(json.dumps(dict(options or {})))
    request = F.struct(
        F.lit(task).alias("task"), *fields, options_json.alias("options")
    )
    return F.when(text.isNotNull(), request)
