"""A full client from any chat model, and a chat function for HTTP services."""

from __future__ import annotations

import json
import urllib.request
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from callsift.models.client import (
    Client,
    Request,
    format_completion_response,
    create_threaded_client,
)
from callsift.models.pieces import chunk_text

# Called with the model's name, the messages and the options. Returns what the model said.
ChatFunction = Callable[[str, Sequence[Mapping[str, str]], Mapping[str, Any]], str]

SENTIMENT_INSTRUCTION = (
    "Rate the customer's mood in this conversation from -1 (angry) to 1 (delighted). "
    "Reply with the number only."
)
LABEL_INSTRUCTION = "Reply with exactly one of these labels and nothing else:"


def create_chat_client(
    chat: ChatFunction, input_limit: int | None = None, threads: int = 1
) -> Client:
    """Answer all three kinds of request by prompting a chat model.

    A text over ``input_limit`` is sent in pieces and never cut short. Their completions are strung
    together, their scores averaged and their labels put to a vote, each weighted by its length.
    Each task has up to ``threads`` requests under way, for which ``chat`` must be thread-safe.
    """

    def answer(model: str, request: Request) -> str:
        options = dict(request.options)
        task = options.pop("task_description", None)
        if request.task == "complete":
            lead = list(request.messages[:-1])
        elif request.task == "sentiment":
            lead = [{"role": "system", "content": SENTIMENT_INSTRUCTION}]
        else:
            lines = filter(None, [task, LABEL_INSTRUCTION, *request.labels])
            lead = [{"role": "system", "content": "\n".join(lines)}]

        pieces = (
            list(chunk_text(request.text, input_limit))
            if input_limit
            else [request.text]
        )
        said = [
            chat(model, [*lead, {"role": "user", "content": piece}], options)
            for piece in pieces
        ]
        weights = [max(len(piece), 1) for piece in pieces]
        if request.task == "complete":
            return format_completion_response(_concatenate_completions(said, pieces))
        if request.task == "sentiment":
            return _weighted_mean_score(said, weights)
        return json.dumps({"label": _weighted_vote(said, weights, request.labels)})

    return create_threaded_client(answer, threads)


@dataclass(frozen=True)
class HttpChat:
    """Posts ``{"model", "messages", ...options}`` and reads ``choices[0].message.content``.

    Most hosted and self-served chat models speak this format. Put credentials into ``headers``
    inside the model's ``connect`` function, so that they are read on the executors.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 120.0

    def __call__(
        self,
        model: str,
        messages: Sequence[Mapping[str, str]],
        options: Mapping[str, Any],
    ) -> str:
        body = json.dumps(
            {**options, "model": model, "messages": list(messages)}
        ).encode()
        headers = {"Content-Type": "application/json", **self.headers}
        request = urllib.request.Request(self.url, body, headers)
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def _concatenate_completions(said: list[str], pieces: list[str]) -> str:
    # Models tend to trim their replies, so each seam gets back the white space that it had.
    seams = [piece[len(piece.rstrip()) :] for piece in pieces[:-1]]
    return "".join(part.rstrip() + seam for part, seam in zip(said, seams)) + said[-1]


def _weighted_mean_score(said: list[str], weights: list[int]) -> str:
    scores = [float(part) for part in said]
    if not all(-1 <= score <= 1 for score in scores):
        raise ValueError(f"scores outside -1 to 1: {scores}")
    return repr(
        sum(score * weight for score, weight in zip(scores, weights)) / sum(weights)
    )


def _weighted_vote(
    said: list[str], weights: list[int], labels: Sequence[str]
) -> str | None:
    def bare(label: str) -> str:
        return label.strip(" \t\r\n\"'.").lower()

    offered = {bare(label): label for label in sorted(labels, reverse=True)}
    votes: Counter[str] = Counter()
    for part, weight in zip(said, weights):
        if bare(part) in offered:
            votes[offered[bare(part)]] += weight
    return min(votes, key=lambda label: (-votes[label], label), default=None)
