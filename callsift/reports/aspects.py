"""Aspect-based sentiment analysis of customer utterances, independent of the taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.functions.scores import is_negative, is_positive, mean_score
from callsift.functions.text import split_sentences, tokens
from callsift.operators.dialogue import AGENT, parse_speaker_turns
from callsift.operators.sentiment import SentimentScorer
from callsift.operators.stop_words import StopWords


def compute_aspect_opinions(
    calls: DataFrame,
    scorer: SentimentScorer,
    stop_words: StopWords,
    min_calls: int = 2,
    id_column: str = "interaction_id",
) -> DataFrame:
    """Aggregate sentiment per aspect with opinions in at least ``min_calls`` translated calls.

    An opinion is a customer or unattributed sentence that contains a sentiment lexicon term. Each
    opinion is scored independently, and its remaining content words are treated as its aspects.
    """
    customer_turns = F.filter(
        parse_speaker_turns(), lambda turn: ~turn["speaker"].eqNullSafe(AGENT)
    )
    sentences = F.flatten(
        F.transform(customer_turns, lambda turn: split_sentences(turn["utterance"]))
    )
    scored_sentences = scorer(
        calls.select(id_column, F.explode(sentences).alias("sentence")), "sentence"
    )
    opinions = scored_sentences.filter(F.col("evidence.n_matches") > 0)
    tokenized = scorer.without_mood_words(
        opinions, F.array_distinct(tokens("sentence")), "words"
    )
    return (
        stop_words.remove(tokenized, F.col("words"), "aspects")
        .select(id_column, "sentiment", F.explode("aspects").alias("aspect"))
        .groupBy("aspect")
        .agg(
            F.count_distinct(id_column).alias("n_calls"),
            F.count("*").alias("n_opinions"),
            F.count_if(is_positive()).alias("n_positive"),
            F.count_if(is_negative()).alias("n_negative"),
            mean_score().alias("avg_sentiment_score"),
        )
        .filter(F.col("n_calls") >= min_calls)
    )
