"""Hierarchical topic and subtopic classification using weighted keywords."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.arrays import let
from callsift.functions.text import tokens
from callsift.operators.analyzer import Analyzer
from callsift.operators.scoring import CueScorer
from callsift.operators.taxonomy import FALLBACK_LABEL, Taxonomy
from callsift.session import run_concurrently

_CHOOSE_LABEL_SQL = f"""
    offer -> coalesce(
        get(filter(offer.ranking, entry -> array_contains(offer.labels, entry.label)), 0),
        struct(
            if(offer.ranking IS NOT NULL AND array_contains(offer.labels, '{FALLBACK_LABEL}'),
                '{FALLBACK_LABEL}', NULL) AS label,
            bigint(NULL) AS score))
"""


def choose_label(ranking: Column, candidates: Column) -> Column:
    """Return the top ``(label, score)`` of a :class:`CueScorer` ranking among ``candidates``.

    Candidates may vary by row. If none is ranked, the score is null and the label falls back to
    ``N/A``, provided that is a candidate. A null ranking (from a null text) yields a null label.
    """
    return let(
        F.struct(ranking.alias("ranking"), candidates.alias("labels")),
        _CHOOSE_LABEL_SQL,
    )


def get_scorable_labels(topic_pairs: DataFrame) -> DataFrame:
    """Return each topic and subtopic as a ``label``, excluding the fallback, which has no terms."""
    labels = topic_pairs.select(F.explode(F.array("topic", "subtopic")).alias("label"))
    return labels.filter(F.col("label") != FALLBACK_LABEL).distinct()


def derive_terms_from_labels(
    topic_pairs: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Build default terms for a taxonomy by tokenizing its labels and removing stop words."""
    terms = get_scorable_labels(topic_pairs).select(
        "label", F.explode(tokens("label")).alias("term"), F.lit(1).alias("weight")
    )
    return terms.join(
        stop_words.select(F.lower("term").alias("term")), "term", "left_anti"
    )


def get_taxonomy_terms(topic_pairs: DataFrame, label_terms: DataFrame) -> DataFrame:
    """Return ``(label, term, weight)`` for the taxonomy's labels, using the taxonomy's casing."""
    terms = label_terms.select(F.lower("label").alias("label_key"), "term", "weight")
    join_cond = F.lower("label") == F.col("label_key")
    return terms.join(get_scorable_labels(topic_pairs), join_cond).select(
        "label", "term", "weight"
    )


class TextClassifier(Analyzer):
    """Adds the highest-scoring ``label`` among each row's ``candidates``, and its ``score``.

    ``label_terms`` has the columns ``label``, ``term`` and ``weight``. Its labels must match the
    candidates exactly.
    """

    def __init__(self, label_terms: DataFrame, candidates: Column):
        self._scorer = CueScorer(label_terms)
        self._candidates = candidates

    def bind(self, rows: DataFrame, words: Column) -> DataFrame:
        return self._scorer.lookup.bind(rows, words)

    def verdict(self, words: Column) -> Column:
        return choose_label(self._scorer.ranking(words), self._candidates)


class TopicClassifier(Analyzer):
    """Adds ``primary_topic``, its ``topic_score``, and one of its subtopics as ``secondary_topic``.

    ``topic_pairs`` is the taxonomy; ``label_terms`` has ``label`` (case-insensitive), ``term`` and
    ``weight``. Each text is scored once, and the scores are reused for both levels.
    """

    def __init__(self, topic_pairs: DataFrame, label_terms: DataFrame):
        self.taxonomy, self._scorer = run_concurrently(
            topic_pairs.sparkSession,
            lambda: Taxonomy(topic_pairs),
            lambda: CueScorer(get_taxonomy_terms(topic_pairs, label_terms)),
        )

    def bind(self, rows: DataFrame, words: Column) -> DataFrame:
        matches = F.flatten(
            F.array_compact(F.transform(words, self._scorer.lookup.get))
        )
        rows = self._scorer.lookup.bind(rows, words)
        return self.taxonomy.bind(
            rows, F.array_append(matches["label"], FALLBACK_LABEL)
        )

    def verdict(self, words: Column) -> Column:
        def classify(ranking: Column) -> Column:
            def with_subtopic(topic: Column) -> Column:
                subtopic = choose_label(
                    ranking, self.taxonomy.subtopics(topic["label"])
                )
                return F.struct(
                    topic["label"].alias("primary_topic"),
                    topic["score"].alias("topic_score"),
                    subtopic["label"].alias("secondary_topic"),
                )

            return let(choose_label(ranking, self.taxonomy.topics()), with_subtopic)

        return let(self._scorer.ranking(words), classify)
