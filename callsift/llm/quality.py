"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences.

A document's *strength* is a linear function of its text features, and the probability that one
document is preferred to another is the logistic function of their difference in strength. Pairs
only determine a ranking, so the decision threshold is set afterwards at a quantile of the strengths.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.llm.batches import to_list_array, map_text_batches
from callsift.llm.words import TokenizedTexts
from callsift.sources.scratch import materialize

# The fraction of words matching each pattern is a feature. All patterns are language-independent.
WORD_KIND_PATTERNS = {
    "plain": r"^\pL[\pL\pM'’-]*[.,;:!?]?$",
    "shouted": r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "letterless": r"^\PL+$",
    "symbol_run": r"[^\pL\pM\pN]{2}",
    "numeric": r"\pN",
    "sentence_end": r"\pL[.!?]$",
    "overlong": r"^.{25}",
}
FEATURES = (*WORD_KIND_PATTERNS, "stuttered", "repeated", "commonest", "brevity")

_QUANTILE_BINS = 2**16


@dataclass(frozen=True)
class QualityModel:
    """Linear model with one weight per entry of :data:`FEATURES` and a decision threshold on strength."""

    weights: tuple[float, ...]
    threshold: float = 0.0

    def strength(self, features: Column) -> Column:
        return sum(
            (weight * features[i] for i, weight in enumerate(self.weights)), F.lit(0.0)
        )

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score`` and ``predicted`` columns, overwriting any with the same names.

        ``score`` is the probability of being preferred to a document at the threshold, and
        ``predicted`` is 1 when it is at least 0.5. Null texts are scored as empty, texts are never
        truncated, and identical texts get identical scores.
        """
        featurized = docs.withColumn("score", extract_text_features(text_col))
        margin = self.strength(F.col("score")) - self.threshold
        scored = featurized.withColumn("score", 1 / (1 + F.exp(-margin)))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def keep_good(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Return the rows predicted to be good, with their original columns unchanged."""
        scored = self.score(
            docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
        )
        return scored.filter(F.col("predicted") == 1).select("row.*")

    def rejecting(self, reject_rate: float, examples: DataFrame) -> QualityModel:
        """Return a copy with its threshold at the ``reject_rate`` quantile of strength in ``examples``.

        Strengths are computed from the ``features`` column and binned into a fine histogram over
        their possible range. The threshold is the midpoint of the gap between occupied bins that
        comes closest to the target rate, so tied strengths stay on the same side of it.
        """
        strength_bound = sum(map(abs, self.weights)) + 1
        bin_width = 2 * strength_bound / _QUANTILE_BINS
        bin_index = F.round(self.strength(F.col("features")) / bin_width)
        histogram = sorted(examples.groupBy(bin_index).count().collect())
        levels = [
            -strength_bound,
            *(bin_width * bin_index for bin_index, _ in histogram),
            strength_bound,
        ]
        cumulative_counts = np.cumsum([0, *(count for _, count in histogram)])
        split_index = int(
            np.argmin(np.abs(cumulative_counts - reject_rate * cumulative_counts[-1]))
        )
        return replace(
            self, threshold=(levels[split_index] + levels[split_index + 1]) / 2
        )


def extract_text_features(text_col: Column | str) -> Column:
    """Return the :data:`FEATURES` of the full text as an array of values between 0 and 1."""
    return map_text_batches(_features, text_col, "array<double>")


def fit_pairwise_model(
    pairs: DataFrame, max_pairs: int = 80_000, l2_penalty: float = 1e-4
) -> QualityModel:
    """Fit weights to the :func:`extract_text_features` arrays in columns ``better`` and ``worse``.

    Newton's method minimises the mean logistic loss of their differences, plus ``l2_penalty`` times
    half the squared weights. Training uses a deterministic sample of at most ``max_pairs`` pairs.
    Pairs with a null are ignored, and all weights are zero if there are no pairs.
    """
    difference = F.zip_with("better", "worse", lambda better, worse: better - worse)
    diffs = pairs.select(difference.alias("gap")).dropna()
    sample = diffs.orderBy(F.xxhash64("gap")).limit(max_pairs).toArrow()["gap"]
    diffs = sample.combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))

    weights = np.zeros(len(FEATURES))
    n = max(len(diffs), 1)

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -diffs @ candidate).sum() / n
            + l2_penalty * (candidate @ candidate) / 2
        )

    while True:
        misrank_prob = np.exp(-np.logaddexp(0, diffs @ weights))
        gradient = l2_penalty * weights - diffs.T @ misrank_prob / n
        hessian = (
            l2_penalty * np.eye(len(weights))
            + (diffs.T * (misrank_prob * (1 - misrank_prob))) @ diffs / n
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if gradient @ step < 1e-14:
            return QualityModel(tuple(weights.tolist()))
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    pairs_per_example: int = 4,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit a quality model from ``labels`` that mark documents as good (1) or bad (0).

    At most ``max_examples`` documents are sampled per class, and each one in the larger sample is
    paired with ``pairs_per_example`` from the other. The threshold is then calibrated to reject the
    same fraction of *all* labelled documents as the labels do. Rows with a null key or any other
    label are ignored, and duplicate labels count once. If either class is missing, every document
    scores 0.5 and is kept.
    """
    valid_labels = labels.filter(F.col(label_col).isin(0, 1)).select(
        key_col, (F.col(label_col) == 1).alias("good")
    )
    featurized = docs.select(key_col, extract_text_features(text_col).alias("features"))
    examples = materialize(
        featurized.join(valid_labels.distinct(), key_col).drop(key_col), "examples"
    )
    class_counts = dict(examples.groupBy("good").count().collect())
    if len(class_counts) < 2:
        return QualityModel((0.0,) * len(FEATURES))

    sample_sizes = {
        is_good: min(count, max_examples) for is_good, count in class_counts.items()
    }
    majority, minority = sorted(
        sample_sizes, key=lambda is_good: (sample_sizes[is_good], is_good), reverse=True
    )
    pair_indices = [
        F.pmod(F.xxhash64("place", F.lit(n)), F.lit(sample_sizes[minority]))
        for n in range(pairs_per_example)
    ]
    majority_sample, minority_sample = (
        _sample_class(examples, is_good, max_examples)
        for is_good in (majority, minority)
    )
    pairs = majority_sample.withColumn("place", F.explode(F.array(pair_indices))).join(
        minority_sample, "place"
    )
    model = fit_pairwise_model(pairs, max_pairs=max_examples * pairs_per_example)
    return model.rejecting(class_counts[False] / sum(class_counts.values()), examples)


def _sample_class(examples: DataFrame, is_good: bool, max_rows: int) -> DataFrame:
    """Sample one class deterministically, as ``better`` or ``worse`` with a 0-based ``place`` index."""
    sort_key = F.xxhash64("features")
    sample = examples.filter(F.col("good") == is_good).orderBy(sort_key).limit(max_rows)
    row_index = F.row_number().over(Window.partitionBy("good").orderBy(sort_key)) - 1
    return sample.select(row_index, "features").toDF(
        "place", "better" if is_good else "worse"
    )


def _features(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts)

    def word_fraction(doc_indices: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, minlength=len(texts)) / np.maximum(
            words.sizes, 1
        )

    features = {}
    for name, pattern in WORD_KIND_PATTERNS.items():
        is_match = pc.match_substring_regex(words.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )
        features[name] = word_fraction(words.owners[is_match[words.codes]])

    doc_word_keys = words.owners * len(words.vocabulary) + words.codes
    features["stuttered"] = word_fraction(
        words.owners[1:][doc_word_keys[1:] == doc_word_keys[:-1]]
    )
    doc_word_keys.sort()
    features["repeated"] = word_fraction(
        words.owners[1:][doc_word_keys[1:] == doc_word_keys[:-1]]
    )
    run_starts = np.flatnonzero(np.diff(doc_word_keys, prepend=-1))
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(
        max_repeats,
        words.owners[run_starts],
        np.diff(run_starts, append=len(doc_word_keys)) - 1,
    )
    features["commonest"] = max_repeats / np.maximum(words.sizes, 1)
    features["brevity"] = 1 / (1 + np.log1p(words.sizes))
    feature_matrix = np.column_stack([features[name] for name in FEATURES])
    return to_list_array(feature_matrix.ravel(), np.full(len(texts), len(FEATURES)))
