"""Expressions for tokenizing text into words, sentences, word n-grams and character n-grams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"\p{L}+"

# Texts with at most this many code points are too short to analyse.
SHORT_TEXT_THRESHOLD = 5


def is_long_enough(text: Column | str = "transcript") -> Column:
    """Check that a text is long enough to analyse. Whitespace counts, and null never qualifies."""
    return F.length(text) > SHORT_TEXT_THRESHOLD


def normalize_key(value: Column | str) -> Column:
    """Lowercase and trim a manually entered value for use as a grouping key; null if empty."""
    return F.nullif(F.trim(F.lower(value)), F.lit(""))


def strip_whitespace(text: Column | str) -> Column:
    """Trim spaces, tabs and line breaks from both ends."""
    return F.btrim(text, F.lit(" \t\r\n"))


def find_all(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Return all matches of a Java regular expression, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def tokens(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into maximal runs of Unicode letters."""
    return find_all(F.lower(text), WORD_PATTERN)


def split_sentences(text: Column | str) -> Column:
    """Split text on ``.``, ``!``, ``?`` and line breaks, trimming spaces from each sentence."""
    return F.transform(
        find_all(text, r"[^.!?\r\n]+"), lambda sentence: F.trim(sentence)
    )


def char_ngrams(text: Column | str) -> Column:
    """Return all overlapping character n-grams of length 1 to 3 within each lowercased word."""
    return F.concat(
        *(find_all(F.lower(text), rf"(?=(\p{{L}}{{{n}}}))", 1) for n in (1, 2, 3))
    )


def extract_ngrams(words_col: str, min_n: int, max_n: int) -> Column:
    """Return the distinct n-grams of ``min_n`` to ``max_n`` words. N-grams never span a null."""

    def build_ngrams_at(first_word: Column, i: Column) -> Column:
        parts, ngrams = [first_word], [first_word]
        for offset in range(1, max_n):
            parts += [F.lit(" "), F.get(words_col, i + offset)]
            ngrams.append(F.concat(*parts))
        return F.when(first_word.isNotNull(), F.array(*ngrams[min_n - 1 :]))

    all_ngrams = F.flatten(F.array_compact(F.transform(words_col, build_ngrams_at)))
    return F.array_compact(F.array_distinct(all_ngrams))
