"""A hidden Markov language model over a corpus's full vocabulary, trained with Baum-Welch.

A text's *tokens* are its words, ASCII-lowercased, followed by one end token. Words are identified
by their 64-bit hashes. States emit *symbols*: each frequent word has its own symbol, and all other
words are bucketed into classes by suffix. Within a class, a word's probability is proportional to
its exact count plus one, with one slot shared by all unseen words. This bounds the matrix sizes,
while the vocabulary, which stays in a table, grows with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.llm.batches import (
    to_list_array,
    to_struct_array,
    offsets,
    map_text_batches,
    broadcast_with_code,
    slices,
    slice_by_bytes,
    sanitize_text,
)
from callsift.llm.hmm import HiddenMarkovModel
from callsift.llm.spans import hash_spans, find_suffix_starts, find_word_spans
from callsift.session import register_pickle_by_value
from callsift.sources.scratch import materialize, scratch_scope

ENDING_LETTERS, ENDING_CLASSES = 3, 1024

# Training splits long texts into consecutive windows of this many tokens. Scoring never splits.
TRAINING_WINDOW = 1024

# An HMM pass loops once per token of the longest text, so large batches amortize the loop overhead.
_TRAINING_TOKENS = 2**20
_SCORING_BYTES = 6 * 2**20

# Each task pre-aggregates this many word counts before emitting them, as Spark's cost is per row.
_PENDING_COUNTS = 2**20


@dataclass(frozen=True)
class CommonWords:
    """The top training words by descending count; the first ``n_symbols`` have their own symbol."""

    words: pd.Index
    counts: np.ndarray
    n_symbols: int

    def look_up(self, tokens: _TokenBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's symbol and count. The count is 0 if it is not common."""
        ranks = self.words.get_indexer(tokens.words)
        is_symbol = (ranks >= 0) & (ranks < self.n_symbols)
        symbols = np.where(is_symbol, ENDING_CLASSES + ranks, tokens.endings).astype(
            np.int32
        )
        return symbols, np.append(self.counts, 0)[ranks]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model. ``vocabulary`` holds every training ``word`` and its ``count``.

    ``class_sizes`` holds the add-one smoothing denominator of each suffix class: the sum of
    ``count + 1`` over its words, plus one for unseen words.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    common: CommonWords
    class_sizes: np.ndarray
    hmm: HiddenMarkovModel

    def score(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return ``key``, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the whole text, and ``unigram_score`` is the baseline
        under an add-one smoothed unigram model. ``n_known`` counts the tokens seen in training. A
        null or empty text has only its end token. Rows with duplicate or null keys are scored
        independently, other columns are ignored, and empty input produces an empty result.
        """
        broadcast_model = broadcast_with_code(
            docs, (self.common, self.class_sizes, self.hmm)
        )
        schema = "n_tokens long, n_known long, log_counts double, score double, rare array<long>"
        partial_scores = map_text_batches(
            lambda t: _score_with_common_words(t, *broadcast_model.value),
            text,
            schema,
            _SCORING_BYTES,
        )
        scored_df = docs.select(
            F.col(key).alias("key"), partial_scores.alias("partial")
        )
        indexed_df = scored_df.select(
            F.monotonically_increasing_id().alias("row"), "key", "partial.*"
        )
        scored_df = materialize(indexed_df, "scores")

        # Common words are excluded and every other word is infrequent, so this join is not skewed.
        rare_tokens_df = scored_df.select("row", F.explode("rare").alias("word"))
        rare_stats_df = (
            rare_tokens_df.join(self.vocabulary, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
            )
        )
        log_rare = F.zeroifnull("log_rare")
        log_total = math.log10(self.n_tokens + self.n_distinct + 1)
        return scored_df.join(rare_stats_df, "row", "left").select(
            F.col("key").alias(key),
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("n_rare")).alias("n_known"),
            (F.col("log_counts") + log_rare - F.col("n_tokens") * log_total).alias(
                "unigram_score"
            ),
            (F.col("score") + log_rare).alias("score"),
        )


def fit_language_model(
    docs: DataFrame,
    states: int = 8,
    iterations: int = 4,
    word_symbols: int = 2**14,
    common_words: int = 2**18,
    text: str = "text",
) -> LanguageModel:
    """Count all tokens in ``docs``, then run ``iterations`` of Baum-Welch over the full corpus.

    The top ``word_symbols`` words that occur at least twice get their own symbols. Counts for the
    top ``common_words`` words are broadcast and the rest are joined; this does not affect results.
    Null texts are treated as empty, and duplicate rows are counted each time. Fitting on an empty
    corpus produces an empty vocabulary.
    """
    register_pickle_by_value()
    texts_df = docs.select(sanitize_text(text).alias("text"))
    counts_df = texts_df.mapInArrow(_count_words, "word long, ending long, count long")
    counts_df = counts_df.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    vocabulary = materialize(counts_df, "vocabulary")

    top_words = _get_most_frequent_words(vocabulary, max(common_words, word_symbols))
    words, endings, counts = (
        top_words[name].to_numpy() for name in ("word", "ending", "count")
    )
    common = CommonWords(
        pd.Index(words), counts, min(word_symbols, int((counts > 1).sum()))
    )
    token_counts, distinct_counts = np.zeros((2, ENDING_CLASSES), np.int64)
    for row in vocabulary.groupBy("ending").agg(F.sum("count"), F.count("*")).collect():
        token_counts[row.ending], distinct_counts[row.ending] = row[1:]
    n_tokens = int(token_counts.sum())
    n_distinct = int(distinct_counts.sum())
    symbol_slice = slice(common.n_symbols)
    np.subtract.at(token_counts, endings[symbol_slice], counts[symbol_slice])
    np.subtract.at(distinct_counts, endings[symbol_slice], 1)

    hmm = HiddenMarkovModel.initial(
        np.concatenate([token_counts, counts[symbol_slice]]), states
    )
    with scratch_scope(docs.sparkSession):
        sequences_df = materialize(_encode_symbols(texts_df, common), "sequences")
        for _ in range(iterations):
            hmm = HiddenMarkovModel.from_counts(
                _compute_expected_counts(sequences_df, hmm)
            )
    class_sizes = token_counts + distinct_counts + 1
    return LanguageModel(
        vocabulary.drop("ending"), n_tokens, n_distinct, common, class_sizes, hmm
    )


def _get_most_frequent_words(vocabulary: DataFrame, n: int) -> pa.Table:
    """Return the top ``n`` words, prefiltering on a minimum count so tasks send few extra rows."""
    histogram = vocabulary.groupBy("count").agg(F.count("*")).collect()
    min_count, cumulative_words = 0, 0
    for min_count, n_words in sorted(histogram, reverse=True):
        cumulative_words += n_words
        if cumulative_words >= n:
            break
    frequent_df = vocabulary.where(F.col("count") >= min_count)
    return frequent_df.orderBy(F.desc("count"), "word").limit(n).toArrow()


def _encode_symbols(texts_df: DataFrame, common: CommonWords) -> DataFrame:
    """Pack each text's ``symbols`` into one binary value, which Spark copies as opaque bytes."""
    broadcast_words = broadcast_with_code(texts_df, common)
    dtype = _symbol_dtype(ENDING_CLASSES + common.n_symbols)

    def encode(batch: pa.Array) -> pa.Array:
        tokens = _TokenBatch.of(batch)
        symbols = broadcast_words.value.look_up(tokens)[0].astype(dtype)[tokens.codes]
        bounds = (offsets(tokens.sizes) * dtype.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(symbols)]
        return pa.Array.from_buffers(pa.binary(), len(batch), buffers)

    return texts_df.select(map_text_batches(encode, "text", "binary").alias("symbols"))


def _symbol_dtype(n_symbols: int) -> np.dtype:
    return np.dtype("<u2" if n_symbols <= 2**16 else "<u4")


def _compute_expected_counts(
    sequences_df: DataFrame, hmm: HiddenMarkovModel
) -> np.ndarray:
    """Run the E-step: accumulate expected counts per partition, then sum them by matrix row."""
    broadcast_hmm = broadcast_with_code(sequences_df, hmm)
    state_cols = [f"state_{i}" for i in range(len(hmm.start))]
    shape = (1 + len(state_cols) + len(hmm.emission), len(state_cols))
    dtype = _symbol_dtype(len(hmm.emission))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            packed = batch["symbols"]
            symbols = np.frombuffer(
                b"".join(packed.to_numpy(zero_copy_only=False)), dtype
            )
            sizes = _window_sizes(pc.binary_length(packed).to_numpy() // dtype.itemsize)
            bounds = offsets(sizes)
            for chunk in slices(sizes, _TRAINING_TOKENS):
                chunk_symbols = symbols[bounds[chunk.start] : bounds[chunk.stop]]
                counts += broadcast_hmm.value.expected_counts(
                    chunk_symbols, sizes[chunk]
                )
        rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch([rows, *counts[rows].T], ["row", *state_cols])

    schema = ", ".join(["row long", *(f"{state} double" for state in state_cols)])
    summed = (
        sequences_df.mapInArrow(count_partition, schema)
        .groupBy("row")
        .sum(*state_cols)
        .toArrow()
    )
    broadcast_hmm.destroy()
    rows, *columns = (column.to_numpy() for column in summed.columns)
    totals = np.zeros(shape)
    totals[rows] = np.column_stack(columns)
    return totals


def _window_sizes(sizes: np.ndarray) -> np.ndarray:
    n_windows = -(-sizes // TRAINING_WINDOW)
    window_sizes = np.full(n_windows.sum(), TRAINING_WINDOW)
    window_sizes[np.cumsum(n_windows) - 1] = sizes - (n_windows - 1) * TRAINING_WINDOW
    return window_sizes


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending, n_pending = [], 0
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            tokens = _TokenBatch.of(batch["text"][rows])
            pending.append((tokens.words, tokens.endings, np.bincount(tokens.codes)))
            n_pending += len(tokens.words)
            if n_pending >= _PENDING_COUNTS:
                yield _merge_word_counts(pending)
                pending, n_pending = [], 0
    if pending:
        yield _merge_word_counts(pending)


def _merge_word_counts(partial_counts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    words, endings, counts = map(np.concatenate, zip(*partial_counts))
    codes, unique_indices = _factorize(words)
    totals = np.zeros(len(unique_indices), np.int64)
    np.add.at(totals, codes, counts)
    return pa.record_batch(
        {
            "word": words[unique_indices],
            "ending": endings[unique_indices],
            "count": totals,
        }
    )


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning the codes and the index of one occurrence of each."""
    codes, uniques = pd.factorize(values, size_hint=len(values) // 3)
    unique_indices = np.empty(len(uniques), np.intp)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


def _score_with_common_words(
    texts: pa.Array,
    common: CommonWords,
    class_sizes: np.ndarray,
    hmm: HiddenMarkovModel,
) -> pa.Array:
    """Score texts with non-common words treated as unseen, and list those in ``rare`` to join."""
    tokens = _TokenBatch.of(texts)
    symbols, counts = common.look_up(tokens)

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[tokens.codes], offsets(tokens.sizes)[:-1])

    log_counts = np.log10(counts + 1)
    within_class_log_probs = log_counts - np.log10(class_sizes).take(
        symbols, mode="clip"
    )
    within_class_scores = sum_per_document(
        np.where(symbols < ENDING_CLASSES, within_class_log_probs, 0)
    )
    n_known = sum_per_document(np.sign(counts))
    rare_codes = tokens.codes[(counts == 0)[tokens.codes]]
    return to_struct_array(
        n_tokens=tokens.sizes,
        n_known=n_known,
        log_counts=sum_per_document(log_counts),
        score=hmm.log10_likelihoods(symbols[tokens.codes], tokens.sizes)
        + within_class_scores,
        rare=to_list_array(tokens.words[rare_codes], tokens.sizes - n_known),
    )


@dataclass(frozen=True)
class _TokenBatch:
    """Dictionary-encoded tokens for a batch of texts.

    Token ``i`` has the hash ``words[codes[i]]`` and the suffix class ``endings[codes[i]]``.
    """

    words: np.ndarray
    endings: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenBatch:
        # Append a placeholder end token to each text, then overwrite it with a space after
        # tokenizing. No real word contains a space, so the end token is distinct from all of them.
        end_marker = pa.scalar(" . ", texts.type)
        separator = pa.scalar("", texts.type)
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(texts), end_marker, separator
        )
        bounds = offsets(pc.binary_length(terminated).to_numpy())
        data = np.frombuffer(terminated.buffers()[2], np.uint8, bounds[-1]).copy()
        starts, ends = find_word_spans(data)
        data[bounds[1:] - 2] = ord(" ")
        sizes = np.diff(np.searchsorted(starts, bounds))

        hashes = hash_spans(data, starts, ends).view(np.int64)
        codes, unique_indices = _factorize(hashes)
        starts = starts[unique_indices]
        ends = ends[unique_indices]
        endings = hash_spans(
            data, find_suffix_starts(data, starts, ends, ENDING_LETTERS), ends
        )
        return cls(
            hashes[unique_indices],
            (endings % ENDING_CLASSES).view(np.int64),
            codes,
            sizes,
        )
