"""Parsers for raw language model responses. Malformed responses yield null instead of an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsift.functions.arrays import let
from callsift.functions.text import find_all

# JSON paths to the result in chat and classification responses.
COMPLETION_PATH = "$.choices[0].messages"
LABEL_PATH = "$.label"

MAX_TOPIC_WORDS = 5

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_NUMBER_PATTERN = (
    r"\A[ \t\r\n]*+(-?)(0|[1-9]\d*+)(?:\.(\d++))?(?:[eE]([+-]?\d++))?[ \t\r\n]*+\z"
)
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'


def is_json(body: Column) -> Column:
    """Check that the text is exactly one well-formed JSON value. Returns false for null."""
    # Spark's parsers stop after the first value, so append a sentinel to detect trailing content.
    # The sentinel is the body's own hash, so the body cannot spoof it.
    sentinel = F.md5(body)
    wrapped = F.concat(F.lit("["), body, F.lit(',"'), sentinel, F.lit('"]'))
    return F.coalesce(
        F.get(F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1)
        == sentinel,
        F.lit(False),
    )


def extract_json_text(body: Column, path: str) -> Column:
    """Extract the value at a case-sensitive path, as a decoded string or else as compact JSON."""
    return F.when(is_json(body), extract_json_text_unchecked(body, path))


def extract_json_text_unchecked(body: Column, path: str) -> Column:
    """Like :func:`extract_json_text`, but assumes valid JSON. Numbers are preserved verbatim."""

    # Spark would convert numbers to doubles, so temporarily encode them as marker-delimited strings.
    def extract(marker: Column) -> Column:
        replacement = F.concat(
            F.lit('$1"<'), marker, F.lit("|$2|"), marker, F.lit('>"')
        )
        value = F.get_json_object(
            F.regexp_replace(body, F.lit(_NEXT_NUMBER_PATTERN), replacement), path
        )
        for prefix, suffix in (('"<', "|"), ("|", '>"'), ("<", "|"), ("|", ">")):
            value = F.replace(value, F.concat(F.lit(prefix), marker, F.lit(suffix)))
        return value

    has_number = body.rlike(_NEXT_NUMBER_PATTERN)
    return F.when(has_number, let(F.md5(body), extract)).otherwise(
        F.get_json_object(body, path)
    )


def match_candidate_label(label: Column, candidates: Column) -> Column:
    """Return the candidate equal to ``label``, falling back to a case-insensitive match or null."""
    matches = F.filter(
        candidates, lambda candidate: F.lower(candidate) == F.lower(label)
    )
    return F.when(F.array_contains(candidates, label), label).otherwise(
        F.array_min(matches)
    )


def is_json_number(body: Column) -> Column:
    """Check that the text is a JSON number, ignoring outer whitespace. Returns false for null."""
    return F.coalesce(body.rlike(_JSON_NUMBER_PATTERN), F.lit(False))


def parse_score(body: Column, scale: int) -> Column:
    """Parse a JSON number as a decimal, rounding half away from zero; null if outside [-1, 1]."""

    def parts_to_decimal(parts: Column) -> Column:
        sign, integer_part, fraction, exponent = (parts[i] for i in range(4))
        # Normalise to 0.<digits> * 10^<magnitude> so the range check is exact at any precision.
        digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
        shift = F.when(exponent == "", 0.0).otherwise(exponent.cast("double"))
        magnitude = F.length(digits) - F.length(fraction) + shift
        leading_digits = F.left(digits, F.lit(scale + 2))
        truncated = F.concat(
            sign, F.lit("0."), leading_digits, F.lit("e"), magnitude.cast("int")
        )
        is_in_range = (magnitude < 1) | ((magnitude == 1) & digits.rlike(r"\A10*\z"))
        value = F.when((digits == "") | (magnitude < -scale), "0").when(
            is_in_range, truncated
        )
        return value.cast(f"decimal({scale + 1},{scale})")

    parts = F.split(F.regexp_replace(body, _JSON_NUMBER_PATTERN, "$1,$2,$3,$4"), ",")
    return F.when(is_json_number(body), let(parts, parts_to_decimal))


def parse_topic_list(body: Column, max_words: int = MAX_TOPIC_WORDS) -> Column:
    """Parse a numbered list into distinct, lowercase, single-spaced entries, preserving order.

    Unnumbered lines, such as a preamble, and entries that are empty or too long are dropped.
    """
    entries = find_all(F.lower(body), r"(?:\A|[\r\n])[0-9]++[.)]([^\r\n]*+)", 1)
    tokenized = F.transform(entries, lambda entry: find_all(entry, r"[^ \t]+"))
    valid_entries = F.filter(
        tokenized, lambda words: F.size(words).between(1, max_words)
    )
    return F.array_distinct(
        F.transform(valid_entries, lambda words: F.array_join(words, " "))
    )
