"""Train language detectors on texts labelled with their language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.arrays import let
from callsift.functions.text import (
    WORD_PATTERN,
    char_ngrams,
    normalize_key,
    is_long_enough,
    tokens,
)
from callsift.learning.terms import (
    CATCH_ALL_TERM,
    build_default_terms,
    is_held_out,
    learn_discriminative_terms,
)
from callsift.operators.joins import join_skewed
from callsift.operators.language import UNKNOWN, LanguageDetector
from callsift.operators.ranking import top_k_per_group
from callsift.sources.scratch import materialize

PROFILE_SIZE = 300


def prepare_labelled_texts(
    df: DataFrame, label_col: str = "language", text_col: str = "transcript"
) -> DataFrame:
    """Add a normalised ``lang`` and a ``text`` column, dropping unlabelled rows and short texts."""
    labelled = df.withColumns(
        {"lang": normalize_key(label_col), "text": F.col(text_col)}
    )
    return labelled.filter(F.col("lang").isNotNull() & is_long_enough("text"))


def fit_profiles(texts: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """Return each language's top character n-grams as ``(lang, feature, weight, n_occurrences)``.

    Weights decrease from ``size`` to 1 by rank, following Cavnar and Trenkle (1994). Words are
    counted first, so that n-grams are only extracted from distinct words.
    """
    ngram_counts = (
        texts.select("lang", F.explode(tokens("text")).alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("feature", F.explode(char_ngrams("word")))
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("n_occurrences"))
    )
    ranked = top_k_per_group(
        ngram_counts, ["lang"], [F.desc("n_occurrences"), "feature"], size
    )
    weight = size + 1 - F.col("rank")
    return ranked.select("lang", "feature", weight.alias("weight"), "n_occurrences")


def compute_confusion_matrix(texts: DataFrame, key: str) -> DataFrame:
    """Fit profiles on the training split and count ``(lang, detected_language)`` on the holdout.

    Each distinct word is scored once, and a text's score is the sum over its words.
    """
    profiles = fit_profiles(texts.filter(~is_held_out(key))).withColumnRenamed(
        "lang", "guess"
    )
    held_out = texts.filter(is_held_out(key))
    words = held_out.select(key, "lang", F.explode_outer(tokens("text")).alias("word"))
    word_scores = _score_words(
        words.select("word").distinct(), materialize(profiles, "profiles")
    )

    prediction = F.min(
        F.when(F.col("guess").isNotNull(), F.struct(-F.col("score"), "guess"))
    )["guess"]
    return (
        join_skewed(
            words, materialize(word_scores, "word_scores"), ["word"], [key], "left"
        )
        .groupBy(key, "lang", "guess")
        .agg(F.sum("score").alias("score"))
        .groupBy(key, "lang")
        .agg(F.coalesce(prediction, F.lit(UNKNOWN)).alias("detected_language"))
        .groupBy("lang", "detected_language")
        .agg(F.count("*").alias("n_docs"))
    )


def _score_words(words: DataFrame, profiles: DataFrame) -> DataFrame:
    # Each word explodes into dozens of rows, which Spark's size-based partitioning does not account for.
    num_partitions = words.sparkSession.sparkContext.defaultParallelism
    words = words.repartition(num_partitions, "word")
    features = words.withColumn("feature", F.explode(char_ngrams("word")))
    matched = join_skewed(features, profiles, ["feature"], ["word"])
    return matched.groupBy("word", "guess").agg(F.sum("weight").alias("score"))


def extract_word_features(text: Column | str) -> Column:
    """Return a text's distinct words, plus prefixes and suffixes that generalise to unseen words."""

    def add_affixes(words: Column) -> Column:
        prefixes = F.transform(
            words, lambda word: F.concat(F.left(word, F.lit(1)), F.lit("-"))
        )
        suffixes = F.transform(
            words, lambda word: F.concat(F.lit("-"), F.right(word, F.lit(3)))
        )
        return F.array_distinct(F.concat(words, prefixes, suffixes))

    return let(F.array_distinct(tokens(text)), add_affixes)


def fit_detector(texts: DataFrame) -> DataFrame:
    """Learn ``(lang, feature, weight)`` over :func:`extract_word_features`, tolerating label noise."""
    examples = texts.select(
        F.lit("language").alias("choice"),
        F.col("lang").alias("label"),
        extract_word_features("text").alias("terms"),
    )
    top_label = (
        examples.groupBy("label").count().orderBy(F.desc("count"), "label").limit(1)
    )
    return (
        learn_discriminative_terms(examples)
        .union(build_default_terms(top_label))
        .toDF("lang", "feature", "weight")
    )


def build_learned_detector(model: DataFrame) -> LanguageDetector:
    """Build a detector from a :func:`fit_detector` model. Texts without letters are labelled unknown."""

    def extract_features(text: str) -> Column:
        return F.when(
            F.col(text).rlike(WORD_PATTERN),
            F.array_append(extract_word_features(text), CATCH_ALL_TERM),
        )

    return LanguageDetector(model, extract_features)
