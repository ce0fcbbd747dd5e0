"""What a model client looks like, and how one task talks to it."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

from callsift.messages import ERROR_PREFIX


@dataclass(frozen=True)
class Request:
    """One question to a model.

    ============= ========================= ===================================
    ``task``      Reads                     Reply
    ============= ========================= ===================================
    ``complete``  ``messages``              ``{"choices": [{"messages": "…"}]}``
    ``sentiment`` ``text``                  a number from -1 to 1
    ``classify``  ``text`` and ``labels``   ``{"label": "…"}``
    ============= ========================= ===================================

    For ``complete``, ``text`` repeats the last message. ``attempt`` counts from 1.
    """

    task: str
    text: str
    messages: Sequence[Mapping[str, str]] = ()
    labels: Sequence[str] = ()
    options: Mapping[str, Any] = field(default_factory=dict)
    attempt: int = 1


# Called with the model's name and a batch. Returns each request's reply, or its own exception.
Client = Callable[[str, Sequence[Request]], Sequence[str | Exception]]


class RequestResult(NamedTuple):
    reply: str | None = None
    attempts: int = 0
    error: str | None = None


def create_sequential_client(answer: Callable[[str, Request], str]) -> Client:
    """Make a client from a function that answers a single request, or raises."""

    def attempt(model: str, request: Request) -> str | Exception:
        try:
            return answer(model, request)
        except Exception as error:
            return error

    return lambda model, requests: [attempt(model, request) for request in requests]


def create_threaded_client(
    answer: Callable[[str, Request], str], threads: int
) -> Client:
    """Like :func:`one_at_a_time`, with up to ``threads`` requests of a batch under way at once.

    A task that talks to a remote model mostly waits, so this saves as many times the cores.
    """
    single = create_sequential_client(answer)

    def client(model: str, requests: Sequence[Request]) -> list[str | Exception]:
        with ThreadPoolExecutor(threads) as pool:
            return list(pool.map(lambda request: single(model, [request])[0], requests))

    return single if threads == 1 else client


def format_completion_response(text: str) -> str:
    """The reply to a ``complete`` request that says ``text``."""
    return json.dumps({"choices": [{"messages": text}]}, ensure_ascii=False)


@dataclass(frozen=True)
class Model:
    """A model, and the limits within which it may be used.

    ``connect`` is sent to the executors and called once per task that has something to ask.
    ``concurrency`` bounds the tasks, each of which has one batch under way at a time; without it
    every core of the cluster sends. Under that bound a task gets about ``rows_per_task`` rows,
    which is what a lost task has to ask again. The wait before a retry doubles each time.

    A failed request normally spoils only its own row. If more than ``max_failure_share`` of a
    step's rows fail, the job fails instead, so that an outage is not taken for an answer.
    """

    connect: Callable[[], Client]
    name: str
    options: Mapping[str, Any] = field(default_factory=dict)
    batch_size: int = 32
    concurrency: int | None = None
    rows_per_task: int = 50_000
    max_attempts: int = 3
    backoff_seconds: float = 1.0
    max_failure_share: float = 1.0

    def __post_init__(self) -> None:
        limits = (
            self.batch_size,
            self.concurrency,
            self.rows_per_task,
            self.max_attempts,
        )
        if any(limit is not None and limit < 1 for limit in limits):
            raise ValueError(f"the limits of a model must be at least 1, not {limits}")
        if not 0 <= self.max_failure_share <= 1:
            raise ValueError(
                f"a share must lie in 0 to 1, not {self.max_failure_share}"
            )

    def send(
        self, client: Client, requests: Sequence[Request | None]
    ) -> list[RequestResult]:
        """Get an outcome for each request. ``None`` is skipped, and no success is asked again."""
        outcomes = [RequestResult()] * len(requests)
        pending = [i for i, request in enumerate(requests) if request is not None]
        size = self.batch_size
        for attempt in range(1, self.max_attempts + 1):
            if pending and attempt > 1:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 2))
            for batch in [
                pending[start : start + size] for start in range(0, len(pending), size)
            ]:
                sent = [self._prepare(requests[i], attempt) for i in batch]
                for i, reply in zip(batch, self._replies(client, sent)):
                    outcomes[i] = (
                        RequestResult(reply, attempt)
                        if isinstance(reply, str)
                        else RequestResult(None, attempt, f"{ERROR_PREFIX}{reply}")
                    )
            pending = [i for i in pending if outcomes[i].error]
        return outcomes

    def _replies(self, client: Client, batch: list[Request]) -> list[str | Exception]:
        """If a batch fails whole, each request goes singly, so only a guilty one loses a try."""
        try:
            return [
                reply for _, reply in zip(batch, client(self.name, batch), strict=True)
            ]
        except Exception as error:
            return (
                [error]
                if len(batch) == 1
                else [self._replies(client, [r])[0] for r in batch]
            )

    def _prepare(self, request: Request, attempt: int) -> Request:
        return replace(
            request, options={**self.options, **request.options}, attempt=attempt
        )
