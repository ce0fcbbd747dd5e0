"""Deterministic mock models for dry-running a job before paying for a hosted model.

They apply simple rules only. Some inject faults based on the text length modulo ``FAULT_MODULUS``,
so that a dry run also exercises retries and the handling of invalid responses.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

import regex
from pyspark.sql import functions as F

from callsift.functions.text import WORD_PATTERN
from callsift.models.chat import (
    LABEL_INSTRUCTION,
    SENTIMENT_INSTRUCTION,
    create_chat_client,
)
from callsift.models.client import (
    Model,
    Request,
    format_completion_response,
    create_sequential_client,
)
from callsift.operators.scoring import deduplicate_cues
from callsift.operators.sentiment import NEGATORS, deduplicate_lexicon
from callsift.operators.taxonomy import FALLBACK_LABEL
from callsift.operators.translation import deduplicate_glossary
from callsift.session import run_concurrently
from callsift.sources.dataset import Dataset
from callsift.sources.mappings import LookupFn, build_lookup

FAULT_MODULUS = 50
MAX_WORD_LENGTH = 40

_WORD_REGEX = regex.compile(WORD_PATTERN)


def uppercase_model() -> Model:
    """Create a model that uppercases ASCII letters and injects permanent and transient errors."""

    def handle_request(model: str, request: Request) -> str:
        fault_code = len(request.text) % FAULT_MODULUS
        if fault_code == 0:
            raise RuntimeError("refused")
        if fault_code == 1 and request.attempt == 1:
            raise RuntimeError("busy")
        return format_completion_response(request.text.encode().upper().decode())

    return _create_offline_model("shouting", handle_request)


def longest_words_model(input_limit: int, n_words: int = 8) -> Model:
    """Create a model that returns the longest distinct words and rejects input over the limit."""

    def handle_request(model: str, request: Request) -> str:
        if len(request.text) > input_limit:
            raise ValueError("input too long")
        words = [
            word
            for word in set(_tokenize(request.text))
            if len(word) <= MAX_WORD_LENGTH
        ]
        return format_completion_response(
            " ".join(sorted(words, key=lambda w: (-len(w), w))[:n_words])
        )

    return _create_offline_model("longest-words", handle_request)


def key_phrase_model(data: Dataset, n_phrases: int = 8) -> Model:
    """Create a model that returns a numbered list of the most frequent bigrams.

    Bigrams that contain a stop word are excluded, and the instruction is ignored.
    """
    is_stop_word = build_lookup(
        data.table("stop_words").dropna().select(F.lower("term"), F.lit(True))
    )

    def handle_request(model: str, request: Request) -> str:
        bigram_counts = Counter(
            f"{first} {second}"
            for clause in regex.findall(r"[\p{L} ]+", request.text.lower())
            for first, second in pairwise(clause.split())
            if not is_stop_word(first) and not is_stop_word(second)
        )
        top_phrases = sorted(
            bigram_counts, key=lambda phrase: (-bigram_counts[phrase], phrase)
        )[:n_phrases]
        return format_completion_response(
            "\n".join(f"{n}. {phrase}" for n, phrase in enumerate(top_phrases, 1))
        )

    return _create_offline_model("key-phrases", handle_request)


def word_list_model(data: Dataset, *, faulty: bool = False) -> Model:
    """Create a model that translates, scores and classifies by word list, like ``Enricher``.

    If ``faulty`` is set, it injects failed translations, out-of-range scores and invalid labels.
    """
    return _create_offline_model("word-lists", _build_word_list_handler(data, faulty))


def word_list_chat_model(data: Dataset, input_limit: int) -> Model:
    """Create a word-list model with a chat interface, to test prompts and long-call chunking."""
    handler = _build_word_list_handler(data, faulty=False)

    def chat(
        model: str, messages: Sequence[Mapping[str, str]], options: Mapping
    ) -> str:
        prompt, text = (message["content"] for message in messages)
        if prompt == SENTIMENT_INSTRUCTION:
            return handler(model, Request("sentiment", text))
        if LABEL_INSTRUCTION in prompt:
            labels = prompt.partition(f"{LABEL_INSTRUCTION}\n")[2].split("\n")
            response = handler(model, Request("classify", text, labels=labels))
            return json.loads(response)["label"] or "None of these fits."
        return json.loads(handler(model, Request("complete", text)))["choices"][0][
            "messages"
        ]

    return Model(
        lambda: create_chat_client(chat, input_limit),
        "word-lists-chat",
        backoff_seconds=0,
    )


def _build_word_list_handler(
    data: Dataset, faulty: bool
) -> Callable[[str, Request], str]:
    label_terms_df = deduplicate_cues(
        data.table("label_terms").withColumn("label", F.lower("label"))
    )
    label_weights = F.map_from_entries(F.collect_list(F.struct("label", "weight")))
    glossary, lexicon, term_weights = run_concurrently(
        data.spark,
        lambda: build_lookup(deduplicate_glossary(data.table("glossary"))),
        lambda: build_lookup(deduplicate_lexicon(data.table("sentiment_lexicon"))),
        lambda: build_lookup(
            label_terms_df.groupBy("term").agg(label_weights.alias("weights"))
        ),
    )

    def handle_request(model: str, request: Request) -> str:
        fault_code = len(request.text) % FAULT_MODULUS if faulty else None
        if request.task == "complete":
            if fault_code == 0:
                raise RuntimeError("refused")
            return format_completion_response(_translate(request.text, glossary))
        if request.task == "sentiment":
            return "7" if fault_code == 1 else _score(request.text, lexicon)
        invalid_label = "not " + " nor ".join(request.labels)
        return json.dumps(
            {
                "label": (
                    invalid_label
                    if fault_code == 2
                    else _classify(request, term_weights)
                )
            }
        )

    return handle_request


def _create_offline_model(name: str, handler: Callable[[str, Request], str]) -> Model:
    return Model(lambda: create_sequential_client(handler), name, backoff_seconds=0)


def _tokenize(text: str) -> list[str]:
    return _WORD_REGEX.findall(text.lower())


def _translate(text: str, glossary: LookupFn) -> str:
    def translate_word(match: regex.Match) -> str:
        translation = glossary(match[0].lower())
        return match[0] if translation is None else translation

    return _WORD_REGEX.sub(translate_word, text)


def _score(text: str, lexicon: LookupFn) -> str:
    weights = [
        -weight if prev_word in NEGATORS else weight
        for prev_word, word in pairwise(["", *_tokenize(text)])
        if (weight := lexicon(word)) is not None
    ]
    score = Decimal(sum(weights)) / (sum(map(abs, weights)) + 1)
    return str(score.quantize(Decimal("0.0001"), ROUND_HALF_UP))


def _classify(request: Request, term_weights: LookupFn) -> str | None:
    scores: Counter[str] = Counter()
    for label_weights in filter(None, map(term_weights, _tokenize(request.text))):
        scores.update(label_weights)
    matched_labels = [
        label
        for label in request.labels
        if label != FALLBACK_LABEL and label.lower() in scores
    ]
    fallback = FALLBACK_LABEL if FALLBACK_LABEL in request.labels else None
    return min(
        matched_labels,
        key=lambda label: (-scores[label.lower()], label),
        default=fallback,
    )
