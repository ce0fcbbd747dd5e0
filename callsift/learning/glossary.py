"""Learn word translations from manually translated calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.arrays import group_by_key, slice_range
from callsift.functions.text import split_sentences, tokens
from callsift.operators.columns import compute_once
from callsift.operators.joins import join_skewed
from callsift.operators.ranking import top_k_per_group
from callsift.sources.scratch import materialize

# Distance in words from the expected position at which a vote's weight halves. It never reaches zero.
HALF_WEIGHT_DISTANCE = 2.5
MAX_VOTE_WEIGHT = 1000


def learn_translations(
    pairs: DataFrame, stop_words: DataFrame, min_pairs: int = 2
) -> DataFrame:
    """Learn ``(term, english, n_pairs)`` for recurring terms from ``(transcript, english_text)``.

    Sentences are aligned first. Each source word then votes for every English word in the aligned
    sentences, weighted by proximity. Votes are normalised by the frequency of both words (Dice
    coefficient), so that common words such as articles do not dominate.
    """
    corpus = compute_once(
        pairs,
        source=_tokenize_sentences("transcript"),
        target=_tokenize_sentences("english_text"),
    )
    corpus = materialize(corpus.select("source", "target"), "pairs")

    occurrences = corpus.select(
        F.explode(group_by_key(F.flatten("source"))).alias("same")
    )
    term_counts = (
        occurrences.groupBy(F.col("same")[0].alias("term"))
        .agg(F.count("*").alias("n_pairs"), F.sum(F.size("same")).alias("term_uses"))
        .filter(F.col("n_pairs") >= min_pairs)
        .join(stop_words.select(F.lower("term").alias("term")), "term", "left_anti")
    )
    term_counts = materialize(term_counts, "terms")
    english_words = corpus.select(F.explode(F.flatten("target")).alias("english"))
    english_words = english_words.groupBy("english").agg(
        F.count("*").alias("english_uses")
    )

    votes = (
        _compute_alignment_votes(corpus)
        .groupBy("term", "english")
        .agg(F.sum("vote").alias("votes"))
    )
    votes = join_skewed(materialize(votes, "votes"), term_counts, ["term"], ["english"])
    votes = join_skewed(votes, english_words, ["english"], ["term"])
    dice = F.col("votes") / (F.col("term_uses") + F.col("english_uses"))
    best_matches = top_k_per_group(votes, ["term"], [dice.desc(), "english"], 1).select(
        "term", "english"
    )
    return term_counts.join(best_matches, "term", "left").select(
        "term", "english", "n_pairs"
    )


def _tokenize_sentences(text_col: str) -> Column:
    tokenized = F.transform(
        split_sentences(text_col), lambda sentence: tokens(sentence)
    )
    return F.filter(tokenized, lambda words: F.size(words) > 0)


def _compute_alignment_votes(corpus: DataFrame) -> DataFrame:
    def align_sentence(sentence: Column, i: Column) -> Column:
        # Align with the target sentences that overlap its relative span (1:1 if the counts match).
        start, end = (
            n.cast("long") * F.size("target") / F.size("source") for n in (i, i + 1)
        )
        target_sentences = slice_range(
            F.col("target"), F.floor(start).cast("int"), F.ceil(end).cast("int")
        )
        return F.struct(
            sentence.alias("source"), F.flatten(target_sentences).alias("target")
        )

    translated = corpus.filter(F.size("target") > 0)
    aligned = translated.select(F.inline(F.transform("source", align_sentence)))
    positions = compute_once(
        aligned,
        terms=_mean_word_positions("source"),
        words=_mean_word_positions("target"),
    )
    source_terms = positions.select(
        "words",
        F.size("target").alias("length"),
        F.inline("terms").alias("term", "expected"),
    )
    word_pairs = source_terms.select(
        "term", "expected", "length", F.inline("words").alias("english", "place")
    )
    distance = (
        (F.col("place") - F.col("expected")) * F.col("length") / HALF_WEIGHT_DISTANCE
    )
    return word_pairs.withColumn(
        "vote", F.ceil(MAX_VOTE_WEIGHT / (1 + distance * distance))
    )


def _mean_word_positions(words_col: str) -> Column:
    """Return each distinct word with its mean position in [0, 1], so repeats add no extra pairs."""

    def compute_mean_position(group: Column) -> Column:
        position_sum = F.aggregate(group["i"], F.lit(0.0), lambda acc, i: acc + i + 0.5)
        return F.struct(
            group[0]["word"],
            (position_sum / F.size(group) / F.size(words_col)).alias("place"),
        )

    indexed_words = F.transform(
        words_col, lambda word, i: F.struct(word.alias("word"), i.alias("i"))
    )
    return F.transform(
        group_by_key(indexed_words, lambda entry: entry["word"]), compute_mean_position
    )
