"""Learn term lists for the topic classifier from hand-labelled calls.

Required columns: ``translated_transcript``, ``reviewed_topic`` and ``reviewed_subtopic``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.text import tokens
from callsift.learning.terms import (
    CATCH_ALL_TERM,
    build_default_terms,
    learn_discriminative_terms,
)
from callsift.operators.classification import TopicClassifier
from callsift.operators.ranking import top_k_per_group
from callsift.operators.stop_words import StopWords
from callsift.operators.taxonomy import FALLBACK_LABEL
from callsift.sources.catalog import Database

LEARNED_TAXONOMY_TABLE = "learned_taxonomy"
LEARNED_TERMS_TABLE = "learned_label_terms"


def find_high_purity_terms(
    calls: DataFrame, stop_words: StopWords, min_calls: int = 3
) -> DataFrame:
    """Return ``(label, term, weight, n_calls, purity)`` for terms that occur mostly in one topic.

    ``purity`` is that topic's share of the calls containing the term, and ``weight`` is
    ``floor(10 * purity)``.
    """
    tokenized = stop_words.remove(
        calls, F.array_distinct(tokens("translated_transcript")), "terms"
    )
    counts = (
        tokenized.select(
            F.col("reviewed_topic").alias("label"), F.explode("terms").alias("term")
        )
        .groupBy("label", "term")
        .agg(F.count("*").alias("n_calls"))
        .withColumn("all_calls", F.sum("n_calls").over(Window.partitionBy("term")))
    )
    n_calls = F.col("n_calls")
    return counts.filter(
        (n_calls >= min_calls) & (n_calls * 2 > F.col("all_calls"))
    ).select(
        "label",
        "term",
        F.expr("int(n_calls * 10 div all_calls)").alias("weight"),
        "n_calls",
        (n_calls / F.col("all_calls")).alias("purity"),
    )


def train_classifier(calls: DataFrame, database: Database) -> None:
    """Learn and save a taxonomy and a term list. ``calls`` is scanned more than once."""
    taxonomy = database.replace(LEARNED_TAXONOMY_TABLE, _count_topic_pairs(calls))
    # Topics are compared with all other topics, and subtopics only with their siblings.
    unpivot_expr = (
        "stack(2, '', reviewed_topic, concat('/', reviewed_topic), reviewed_subtopic)"
    )
    examples = calls.select(
        F.array_distinct(tokens("translated_transcript")).alias("terms"),
        F.expr(unpivot_expr).alias("choice", "label"),
    )
    terms = learn_discriminative_terms(examples.dropna(subset="label"))
    database.replace(
        LEARNED_TERMS_TABLE,
        terms.union(build_default_terms(_get_default_labels(taxonomy))),
    )


class LearnedClassifier(TopicClassifier):
    """Labels calls with the model saved by :func:`train_classifier`. Usable in an ``Enricher``."""

    def __init__(self, database: Database):
        super().__init__(
            database.read(LEARNED_TAXONOMY_TABLE), database.read(LEARNED_TERMS_TABLE)
        )

    def bind(self, df: DataFrame, words: Column) -> DataFrame:
        return super().bind(df, F.array_append(words, CATCH_ALL_TERM))

    def verdict(self, words: Column) -> Column:
        return super().verdict(F.array_append(F.array_distinct(words), CATCH_ALL_TERM))


def _count_topic_pairs(calls: DataFrame) -> DataFrame:
    """Return ``(topic, subtopic, n_calls)``, keeping only the most frequent case variant."""
    topic_window = Window.partitionBy(F.lower("topic")).orderBy(
        F.desc("topic_calls"), "topic"
    )
    subtopic_partition = Window.partitionBy("topic", F.lower("subtopic"))
    subtopic_window = subtopic_partition.orderBy(F.desc("n_calls"), "subtopic")
    return (
        calls.groupBy("reviewed_topic", "reviewed_subtopic")
        .count()
        .toDF("topic", "subtopic", "n_calls")
        .withColumn("topic_calls", F.sum("n_calls").over(Window.partitionBy("topic")))
        .withColumn(
            "is_usual",
            (F.rank().over(topic_window) == 1) & (F.rank().over(subtopic_window) == 1),
        )
        .filter("is_usual")
        .select("topic", "subtopic", "n_calls")
    )


def _get_default_labels(taxonomy: DataFrame) -> DataFrame:
    """Return the most frequent topic, and each topic's fallback or else most frequent subtopic."""
    topics = taxonomy.groupBy(F.col("topic").alias("label")).agg(
        F.sum("n_calls").alias("n_calls")
    )
    top_topic = topics.orderBy(F.desc("n_calls"), "label").limit(1).select("label")
    order_by = [F.col("subtopic") != FALLBACK_LABEL, F.desc("n_calls"), "subtopic"]
    return top_topic.union(
        top_k_per_group(taxonomy.dropna(), ["topic"], order_by, 1).select("subtopic")
    )
