"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.llm.batches import map_text_batches
from callsift.llm.deobfuscation import PREFILTER_PATTERN, deobfuscate

SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, disguised: boolean>>"
_ARROW_SPAN_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "disguised": pa.bool_(),
    }
)


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    disguised: bool


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15


# Pattern and match validator for each PII kind. (*SKIP) does not change the matches: it only stops
# a failed attempt from restarting inside the same run of characters, which would take quadratic time.
PII_DETECTORS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"), _is_ip),
    "card": (regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}


def find_pii(
    docs: DataFrame, text_col: str = "text", output_col: str = "spans"
) -> DataFrame:
    """Add ``output_col`` with the PII spans of the full text, typed as :data:`SPANS_SCHEMA`.

    Offsets are in code points, with exclusive ends. Spans are sorted by start and then in
    :data:`PII_DETECTORS` order. Plain identifiers are the leftmost matches of each kind that pass
    validation. ``disguised`` ones match only after deobfuscation, and their offsets refer to the
    original text. Null and empty texts have no spans. All rows are returned, including duplicates,
    and an existing ``output_col`` is overwritten.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans = [
            find_spans(text) if may_contain_pii else []
            for text, may_contain_pii in _prefilter_texts(texts)
        ]
        return pa.array(spans, pa.list_(_ARROW_SPAN_TYPE))

    return docs.withColumn(
        output_col, map_text_batches(detect_batch, text_col, SPANS_SCHEMA)
    )


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each span detected by :func:`find_pii` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged and use the placeholder of the first. The remaining text, other
    columns and null texts are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = [
            _redact_text(text) if may_contain_pii else text
            for text, may_contain_pii in _prefilter_texts(texts)
        ]
        return pa.array(redacted, texts.type)

    return docs.withColumn(
        text_col,
        F.when(
            F.col(text_col).isNotNull(),
            map_text_batches(redact_batch, text_col, "string"),
        ),
    )


def find_spans(text: str) -> list[Span]:
    """Return the plain PII spans of a text, plus obfuscated ones not within a plain span of their kind."""
    deobfuscated, spans = deobfuscate(text), []
    for kind, (pattern, is_valid) in PII_DETECTORS.items():
        plain_spans = [
            match.span() for match in pattern.finditer(text) if is_valid(match[0])
        ]
        spans += [Span(*span, kind, False) for span in plain_spans]
        if deobfuscated.text != text:
            deobfuscated_spans = (
                m.span() for m in pattern.finditer(deobfuscated.text) if is_valid(m[0])
            )
            source_spans = (
                deobfuscated.source_span(*span) for span in deobfuscated_spans
            )
            spans += [
                Span(*span, kind, True)
                for span in source_spans
                if not _is_within(span, plain_spans)
            ]
    return sorted(spans, key=lambda span: span.start)


def _is_within(span: tuple[int, int], disjoint_spans: list[tuple[int, int]]) -> bool:
    index = bisect_right(disjoint_spans, span[0], key=lambda other: other[0])
    return index > 0 and span[1] <= disjoint_spans[index - 1][1]


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[str, bool]]:
    """Pair each text with whether a fast regex prefilter shows that it may contain PII."""
    return zip(
        texts.to_pylist(),
        pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist(),
    )


def _redact_text(text: str) -> str:
    parts, cursor = [], 0
    for span in find_spans(text):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
