"""Detect benchmark passages in training texts using spaced seeds, tolerating word substitutions.

A *seed* is the hash of the words that a mask selects from a window of text. When a document and a
benchmark item share a seed, they are aligned at that position and compared word by word, ignoring
case and punctuation.

Almost no corpus seeds occur in the benchmark. A fixed-size Bloom filter lets tasks discard most of
the non-matching seeds before the join. It has no false negatives, so a larger benchmark only makes
it less selective.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.llm.batches import (
    to_list_array,
    to_struct_array,
    offsets,
    map_text_batches,
    broadcast_with_code,
    sanitize_text,
)
from callsift.llm.sieve import split_by_bloom_filter
from callsift.llm.words import TokenizedTexts, hash_windows
from callsift.operators.columns import compute_once
from callsift.sources.scratch import materialize

# A seed's high bits select a 64-bit filter word, and the six bits at each shift select a bit in it.
_WORD_BITS = 20
_BIT_SHIFTS = (38, 32, 26)

_SEEDED_SCHEMA = "words array<bigint>, seeds array<struct<seed: bigint, place: bigint>>"


@dataclass(frozen=True)
class OverlapConfig:
    """A document overlaps an item if at least ``matches`` of ``window`` aligned words are equal.

    An item with fewer than ``matches`` words must match in full, and one shorter than every mask
    cannot be detected. For any four substitutions within 17 words, one of the default ``masks``
    avoids them all, so no overlap is missed. In a mask, 1 selects a word and 0 ignores it.
    """

    window: int = 17
    matches: int = 13
    masks: tuple[str, ...] = (
        "111111",
        "11010111",
        "1110010011",
        "10010100111",
        "11000001001101",
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``key_col``, ``contaminated``, ``n_items``, ``item_id`` and ``matched_words`` per row.

    ``benchmark`` has ``item_id`` and ``text``. ``n_items`` counts the distinct item texts that
    overlap any part of the document. ``matched_words`` is the highest number of matching words in
    an alignment, and ``item_id`` identifies that item, with ties going to the smallest id. For a
    clean document, ``item_id`` is null and ``matched_words`` is 0.

    Null and empty texts never overlap. Rows with duplicate or null keys are each evaluated on their
    own text, either table may be empty, and other columns are ignored.
    """
    overlaps = _find_overlaps(docs, benchmark, config, key_col, text_col)
    doc_keys = docs.select(
        F.col(key_col).alias("key"), _identity(key_col, text_col).alias("document")
    )
    return doc_keys.join(overlaps, "document", "left").select(
        F.col("key").alias(key_col),
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "item_id",
        F.zeroifnull("matched_words").alias("matched_words"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_contamination` reports as clean, with all their columns.

    Rows that a Bloom filter proves clean bypass the shuffle.
    """
    contaminated = _find_overlaps(docs, benchmark, config, key_col, text_col).select(
        "document"
    )
    clean, candidates = split_by_bloom_filter(
        docs, _identity(key_col, text_col), contaminated
    )
    keyed = candidates.select(
        F.struct("*").alias("row"), _identity(key_col, text_col).alias("document")
    )
    false_positives = keyed.join(
        contaminated.hint("shuffle_hash"), "document", "left_anti"
    )
    return clean.union(false_positives.select("row.*"))


def _identity(key_col: str, text_col: str) -> Column:
    """Return a 128-bit row fingerprint. It includes the key to avoid skew from duplicate texts."""
    return F.struct(
        F.xxhash64(key_col).alias("key"), F.xxhash64(text_col).alias("text")
    )


def _find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig,
    key_col: str,
    text_col: str,
) -> DataFrame:
    distinct_items = benchmark.groupBy(sanitize_text("text").alias("text")).agg(
        F.min("item_id").alias("id")
    )
    item_key = F.struct("id", F.xxhash64("text").alias("digest")).alias("item")
    items = materialize(
        _extract_seeds(distinct_items, item_key, "text", config), "items"
    )
    bloom_filter = broadcast_with_code(docs, _build_bloom_filter(items))
    doc_key = _identity(key_col, text_col).alias("document")
    candidates = materialize(
        _extract_seeds(docs, doc_key, text_col, config, bloom_filter), "suspects"
    )

    item_seeds = items.select("item", F.inline("seeds").alias("seed", "item_place"))
    hits = candidates.select("document", F.inline("seeds")).join(item_seeds, "seed")
    shift = (F.col("place") - F.col("item_place")).cast("int").alias("shift")
    alignments = materialize(
        hits.select("document", "item", shift).distinct(), "alignments"
    )

    item_words = items.select("item", F.col("words").alias("item_words"))
    item_offset = F.greatest(-F.col("shift"), F.lit(0))
    length = (
        F.least(F.size("item_words"), F.size("words") - F.col("shift")) - item_offset
    )
    match_flags = F.zip_with(
        F.slice("words", F.col("shift") + item_offset + 1, length),
        F.slice("item_words", item_offset + 1, length),
        lambda word, item_word: word == item_word,
    )
    min_matches = F.least(F.size("item_words"), F.lit(config.matches))
    aligned = alignments.join(item_words, "item").join(
        candidates.drop("seeds"), "document"
    )
    compared = compute_once(aligned, equal=match_flags)
    confirmed = compared.filter(
        _max_matches_in_window(F.col("equal"), config.window) >= min_matches
    )
    n_matched = F.size(F.array_remove("equal", False)).cast("long")
    summary = confirmed.groupBy("document").agg(
        F.count_distinct("item").alias("n_items"),
        F.min(F.struct(-n_matched, "item.id"))["id"].alias("item_id"),
        F.max(n_matched).alias("matched_words"),
    )
    return materialize(summary, "overlaps")


def _max_matches_in_window(match_flags: Column, window: int) -> Column:
    def count_matches(_: Column, start: Column) -> Column:
        return F.size(F.array_remove(F.slice(match_flags, start + 1, window), False))

    return F.array_max(F.transform(match_flags, count_matches))


def _extract_seeds(
    df: DataFrame,
    row_key: Column,
    text_col: str,
    config: OverlapConfig,
    bloom_filter: Broadcast[np.ndarray] | None = None,
) -> DataFrame:
    """Return hashed ``words`` and ``seeds`` for texts with at least one seed.

    If ``bloom_filter`` is given, only seeds that pass it are kept.
    """

    def compute_seeds(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(texts)
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", ""
        )
        words = words.respelled(normalized)
        hashes = words.hashes()
        seeds_by_mask = _iter_seeds(
            hashes,
            words.owners,
            config.masks,
            bloom_filter.value if bloom_filter else None,
        )
        seeds, starts = map(np.concatenate, zip(*seeds_by_mask))
        order = np.argsort(starts)
        text_idx = words.owners[starts[order]]
        n_seeds = np.bincount(text_idx, minlength=len(texts))
        positions = starts[order] - offsets(words.sizes)[text_idx]
        has_seeds = n_seeds > 0
        return to_struct_array(
            words=to_list_array(
                hashes[has_seeds[words.owners]].view(np.int64), words.sizes * has_seeds
            ),
            seeds=to_list_array(
                to_struct_array(seed=seeds[order].view(np.int64), place=positions),
                n_seeds,
            ),
        )

    seeded = df.select(
        row_key,
        map_text_batches(compute_seeds, text_col, _SEEDED_SCHEMA).alias("seeded"),
    )
    return seeded.select(seeded.columns[0], "seeded.*").filter(F.size("seeds") > 0)


def _iter_seeds(
    hashes: np.ndarray,
    text_idx: np.ndarray,
    masks: tuple[str, ...],
    bloom_filter: np.ndarray | None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each mask's seeds and their start indices, excluding seeds that span multiple texts."""
    for mask_idx, mask in enumerate(masks):
        mask_positions = [position for position, flag in enumerate(mask) if flag == "1"]
        seeds = hash_windows(hashes, mask_positions) + np.uint64(mask_idx)
        if bloom_filter is None:
            starts = np.arange(len(seeds))
        else:
            filter_words = bloom_filter.take((seeds >> 64 - _WORD_BITS).view(np.int64))
            starts = np.flatnonzero(filter_words)
            for shift in _BIT_SHIFTS:
                starts = starts[
                    (filter_words[starts] >> (seeds[starts] >> shift & 63) & 1) == 1
                ]
        starts = starts[text_idx[starts] == text_idx[starts + mask_positions[-1]]]
        yield seeds[starts], starts


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter containing all seeds of the benchmark items."""
    word_idx = F.shiftrightunsigned("seed", 64 - _WORD_BITS)
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {n}) & 63))" for n in _BIT_SHIFTS
    )
    nonzero_words = (
        items.select(F.inline("seeds"))
        .groupBy(word_idx)
        .agg(F.bit_or(F.expr(bitmask_expr)))
        .toArrow()
    )
    bitmap = np.zeros(2**_WORD_BITS, np.int64)
    bitmap[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bitmap.view(np.uint64)
