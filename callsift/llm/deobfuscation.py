"""Deobfuscate identifiers in text while tracking character offsets back to the source.

Each transducer rewrites a text and records its edits. Applied in sequence, they normalize
``jоhn [at] example dot org`` or ``five five five`` into a form that a regex can match, and any
span of the result can be mapped back to its span in the source text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass

# Maps Cyrillic and Greek letters, dashes and dots to their ASCII lookalikes.
HOMOGLYPHS = str.maketrans(
    "аеорсухіјѕԁһӏԛԝ АВЕКМНОРСТХІЈЅ οανιρυ ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ ‐‒–−。",
    "aeopcyxijsdhlqw ABEKMHOPCTXIJS oavipu ABEZHIKMNOPTYX ----.",
)
DIGIT_WORDS = dict(
    zip("oh zero one two three four five six seven eight nine".split(), "00123456789")
)

_DIGIT_WORD_PATTERN = "|".join(DIGIT_WORDS)
_OPEN, _CLOSE = r" ?[\[({<] ?", r" ?[\])}>] ?"
_OBFUSCATED_DOT_PATTERN = rf"(?:{_OPEN}(?:dot|\.){_CLOSE}| dot )"

# Texts with no match contain no identifier, plain or obfuscated. The pattern is RE2-compatible.
PREFILTER_PATTERN = (
    rf"(?i)[0-9@]|[^\x00-\x7FÀ-ÿ]|\b(?:{_DIGIT_WORD_PATTERN}|dot)\b|[\[({{<]"
)


@dataclass(frozen=True)
class RewrittenText:
    """A rewritten text and its edits, each stored as ``(start, end, source_start, source_end)``."""

    text: str
    edits: list[tuple[int, int, int, int]]
    origin: RewrittenText | None = None

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span back through all rewrites to its span in the original text."""
        start = self._came_from(start)[0]
        end = self._came_from(end - 1)[1]
        return self.origin.source_span(start, end) if self.origin else (start, end)

    def _came_from(self, position: int) -> tuple[int, int]:
        edit_index = bisect_right(self.edits, position, key=lambda edit: edit[0]) - 1
        _, end, source_start, source_end = (
            self.edits[edit_index] if edit_index >= 0 else (0, 0, 0, 0)
        )
        source_pos = source_end + position - end
        return (
            (source_start, source_end)
            if position < end
            else (source_pos, source_pos + 1)
        )


@dataclass(frozen=True)
class Transducer:
    """Replaces each match of ``pattern`` with ``rewrite(match)``, leaving other text unchanged."""

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def __call__(self, source: RewrittenText) -> RewrittenText:
        edits, length_delta = [], 0

        def replace(match: re.Match) -> str:
            nonlocal length_delta
            replacement = self.rewrite(match)
            if len(replacement) != len(match[0]):
                start = match.start() + length_delta
                edits.append((start, start + len(replacement), *match.span()))
                length_delta += len(replacement) - len(match[0])
            return replacement

        return RewrittenText(self.pattern.sub(replace, source.text), edits, source)


def _normalize_character(match: re.Match) -> str:
    character = match[0]
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    normalized = unicodedata.normalize("NFKC", character).translate(HOMOGLYPHS)
    return normalized if normalized.isascii() else character


def _compile_transducer(pattern: str, rewrite: Callable[[re.Match], str]) -> Transducer:
    return Transducer(re.compile(pattern, re.IGNORECASE), rewrite)


_DOMAIN_LABEL_PATTERN = "[a-z0-9-]{1,63}"

TRANSDUCERS = (
    # Normalize homoglyphs and non-ASCII digits, and strip invisible characters.
    Transducer(re.compile(r"[^\x00-\x7FÀ-ÿ]"), _normalize_character),
    # Convert spelled-out digits and "plus", dropping separators between consecutive digit words.
    _compile_transducer(
        rf"\b((?a:{_DIGIT_WORD_PATTERN}))\b(?:(?:,? |-)(?=(?:{_DIGIT_WORD_PATTERN})\b))?",
        lambda match: DIGIT_WORDS[match[1].lower()],
    ),
    _compile_transducer(r"\bplus (?=[0-9])", lambda _: "+"),
    # A bare "at" is common in prose, so only replace it before a domain with an obfuscated dot.
    _compile_transducer(
        rf"{_OPEN}(?:at|@){_CLOSE}| @ (?={_DOMAIN_LABEL_PATTERN}(?:\.[a-z]|{_OBFUSCATED_DOT_PATTERN}))"
        rf"| at (?=(?:{_DOMAIN_LABEL_PATTERN}\.){{0,8}}{_DOMAIN_LABEL_PATTERN}{_OBFUSCATED_DOT_PATTERN}[a-z])",
        lambda _: "@",
    ),
    _compile_transducer(
        rf"(?<=[a-z0-9]){_OBFUSCATED_DOT_PATTERN}(?=[a-z0-9])", lambda _: "."
    ),
)


def deobfuscate(text: str) -> RewrittenText:
    rewritten = RewrittenText(text, [])
    for transducer in TRANSDUCERS:
        rewritten = transducer(rewritten)
    return rewritten
