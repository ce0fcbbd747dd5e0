"""Unsupervised topic discovery based on frequent n-grams in call transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.functions.replies import MAX_TOPIC_WORDS
from callsift.functions.text import extract_ngrams, tokens
from callsift.operators.stop_words import StopWords
from callsift.sources.scratch import materialize

N_TOPICS = 8
PAGE_SIZE = 2000


def propose_topics(
    calls: DataFrame,
    stop_words: StopWords,
    n_topics: int = N_TOPICS,
    max_words: int = MAX_TOPIC_WORDS,
    first: str = "date_created",
) -> DataFrame:
    """Propose topics for translated calls, as ``(rank, topic, n_texts, n_calls, first)``.

    Texts are deduplicated first, so boilerplate counts once. Candidates are n-grams without stop
    words that occur in at least two and at most half of the distinct texts. They are ranked by
    document frequency times word count and selected greedily, skipping any that share a word with
    an already selected topic. ``first`` is the minimum of that column over a topic's calls.
    """
    texts = calls.groupBy("translated_transcript").agg(
        F.count("*").alias("n_calls"), F.min(first).alias("first")
    )
    texts = stop_words.blank(texts, tokens("translated_transcript"), "words")
    # Append an empty sentinel phrase to every text, so its count is the total number of texts.
    ngrams = F.array_append(extract_ngrams("words", 1, max_words), "")
    counts = (
        texts.select(F.explode(ngrams).alias("topic"), "n_calls", "first")
        .groupBy("topic")
        .agg(
            F.count("*").alias("n_texts"),
            F.sum("n_calls").alias("n_calls"),
            F.min("first").alias("first"),
        )
    )
    shared_phrases = materialize(counts.filter(F.col("n_texts") >= 2), "phrases")
    total_texts = shared_phrases.agg(F.max("n_texts")).first()[0] or 0
    candidates = shared_phrases.filter(F.col("n_texts") <= total_texts // 2)

    selected = _select_disjoint_topics(candidates, n_topics)
    rank = F.array_position(F.lit(selected).cast("array<string>"), F.col("topic")).cast(
        "int"
    )
    topics = candidates.filter(F.col("topic").isin(selected))
    return topics.select(rank.alias("rank"), "*").orderBy("rank")


def _select_disjoint_topics(candidates: DataFrame, n_topics: int) -> list[str]:
    """Greedily select topics with no words in common, paging through the ranked candidates.

    Every non-empty page yields at least one topic.
    """
    words = F.split("topic", " ")
    sort_order = [F.desc(F.col("n_texts") * F.size(words)), "topic"]
    selected: list[str] = []
    used_words: set[str] = set()
    while len(selected) < n_topics:
        is_disjoint = ~F.arrays_overlap(
            words, F.lit(sorted(used_words)).cast("array<string>")
        )
        page = (
            candidates.filter(is_disjoint)
            .orderBy(*sort_order)
            .select("topic")
            .take(PAGE_SIZE)
        )
        for (phrase,) in page:
            if len(selected) < n_topics and used_words.isdisjoint(phrase.split(" ")):
                selected.append(phrase)
                used_words.update(phrase.split(" "))
        if len(page) < PAGE_SIZE:
            break
    return selected


def find_frequent_phrases(
    calls: DataFrame, stop_words: StopWords, min_support: float = 0.01
) -> DataFrame:
    """Return the bigrams that occur in at least a ``min_support`` fraction of translated calls.

    Counts are exact at any scale. Phrases are partially aggregated per task before the shuffle.
    """
    tokenized = stop_words.blank(calls, tokens("translated_transcript"), "words")
    # Append an empty sentinel phrase to every call, so its count is the total number of calls.
    bigram = F.explode(F.array_append(extract_ngrams("words", 2, 2), "")).alias(
        "phrase"
    )
    counts = (
        tokenized.select(bigram)
        .groupBy("phrase")
        .agg(F.count("*").alias("approx_calls"))
    )
    counts = materialize(counts, "phrases")
    n_calls = counts.agg(F.max("approx_calls")).first()[0] or 0
    is_frequent = (F.col("phrase") != "") & (
        F.col("approx_calls") >= round(min_support * n_calls, 6)
    )
    return counts.filter(is_frequent).withColumn(
        "total_calls", F.lit(n_calls).cast("bigint")
    )
