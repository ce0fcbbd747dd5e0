"""Extract a page's main text as its maximum-scoring subsequence (Pasternack and Roth, WWW 2009).

Labelled pages are used to estimate the probability ``p`` that a word or tag in a given context is
part of the main content. Of the log-odds ``log p - log(1 - p)``, a tag scores the negative term and
a word the positive one. The contiguous run of tokens with the highest sum is the main content.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.llm.batches import (
    map_text_batches,
    broadcast_with_code,
    slice_by_bytes,
    sanitize_text,
)
from callsift.llm.markup import Token, render_plain_text, parse_page
from callsift.session import register_pickle_by_value

# Prior probability that a token of each kind is part of the main content.
WORD_PRIORS = {"prose": 0.85, "container": 0.7, "link": 0.15, "furniture": 0.001}
TAG_PRIORS = {
    "prose": 0.85,
    "inline": 0.85,
    "container": 0.1,
    "link": 0.5,
    "furniture": 0.5,
}

# Clamp probabilities to this range so that a few words cannot outweigh a container boundary.
LEAST_SHARE, GREATEST_SHARE = 0.001, 0.95

# Contexts are hashed into this many buckets, which bounds the model size for any number of sites.
CONTEXT_BUCKETS = 2**17

_PRIOR_TOKENS = 4


@dataclass(frozen=True)
class TokenWeights:
    """In-content and total token counts, keyed by ``(is_word, kind, bucket)``.

    Bucket -1 aggregates all contexts. Without counts, only the priors apply.
    """

    counts: dict[tuple[bool, str, int], tuple[int, int]] = field(default_factory=dict)

    def of(self, is_word: bool, kind: str, context: str | None) -> float:
        """Score a token. Rare contexts back off to their kind, and rare kinds to their prior."""
        prob = (WORD_PRIORS if is_word else TAG_PRIORS)[kind]
        for bucket in _context_buckets(context):
            n_content, n_total = self.counts.get((is_word, kind, bucket), (0, 0))
            prob = (n_content + _PRIOR_TOKENS * prob) / (n_total + _PRIOR_TOKENS)
        prob = min(max(prob, LEAST_SHARE), GREATEST_SHARE)
        return -math.log1p(-prob) if is_word else math.log(prob)


def fit_weights(
    pages: DataFrame, html: str = "html", content: str | None = None
) -> TokenWeights:
    """Fit weights by counting the tokens inside and outside the content of all labelled pages.

    The optional ``content`` column holds the content's ``[start, end]`` code point offsets in the
    HTML. Pages without it are labelled using the content span declared in their own markup. Pages
    with neither are skipped.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["html"]):
                if token_counts := _count_tokens(batch[rows].to_pylist()):
                    yield pa.RecordBatch.from_pylist(token_counts)

    register_pickle_by_value()
    span = (F.col(content) if content else F.lit(None)).cast("array<bigint>")
    labelled_df = pages.select(
        sanitize_text(html).alias("html"), F.array_compact(span).alias("span")
    )
    totals_df = (
        labelled_df.mapInArrow(
            count_partition,
            "is_word boolean, kind string, cell long, inside long, n long",
        )
        .groupBy("is_word", "kind", "cell")
        .sum("inside", "n")
    )
    return TokenWeights({row[:3]: row[3:] for row in totals_df.collect()})


def extract_main_text(
    pages: DataFrame, weights: TokenWeights, html: str = "html", output: str = "text"
) -> DataFrame:
    """Add an ``output`` column with each page's highest-scoring region, one text block per line.

    Boilerplate inside the region, such as an advert, is dropped, and a region that extends past the
    page's declared content is clipped to it. Null or empty HTML, or a page without words, produces
    an empty string. Ties go to the first region. All rows are preserved, including duplicates, and
    an existing ``output`` column is overwritten.
    """
    broadcast_weights = broadcast_with_code(pages, weights)

    def extract_batch(sources: pa.Array) -> pa.Array:
        get_weight = functools.cache(broadcast_weights.value.of)
        return pa.array(
            [_extract_page_text(s, get_weight) for s in sources.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(output, map_text_batches(extract_batch, html, "string"))


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first contiguous slice with the maximum positive sum (Kadane's algorithm)."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_slice = slice(start, end)
            best_sum = running_sum
    return best_slice


def _extract_page_text(
    source: str, get_weight: Callable[[bool, str, str | None], float]
) -> str:
    tokens, declared_span = parse_page(source)
    scores = (
        _token_size(t) * get_weight(t.text is not None, t.kind, t.context)
        for t in tokens
    )
    region = tokens[find_max_subarray(scores)]
    return render_plain_text(
        declared_span and [t for t in region if t.offset in declared_span] or region
    )


def _count_tokens(pages: list[dict]) -> list[dict]:
    content_counts = Counter()
    total_counts = Counter()
    for page in pages:
        tokens, declared_span = parse_page(page["html"])
        content_span = (
            range(*page["span"]) if len(page["span"] or ()) == 2 else declared_span
        )
        for token in tokens if content_span is not None else ():
            feature = (token.text is not None, token.kind, token.context)
            size = _token_size(token)
            total_counts[feature] += size
            content_counts[feature] += size * (token.offset in content_span)
    return [
        dict(
            is_word=is_word,
            kind=kind,
            cell=bucket,
            inside=content_counts[is_word, kind, context],
            n=n,
        )
        for (is_word, kind, context), n in total_counts.items()
        for bucket in _context_buckets(context)
    ]


def _token_size(token: Token) -> int:
    return 1 if token.text is None else len(token.text.split())


def _context_buckets(context: str | None) -> tuple[int, ...]:
    return (-1, zlib.crc32(context.encode()) % CONTEXT_BUCKETS) if context else (-1,)
