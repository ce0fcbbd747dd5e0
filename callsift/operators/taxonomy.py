"""The two-level topic taxonomy that provides candidate labels for classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.operators.lookup import Lookup

# Catch-all taxonomy label for texts that match no other label under the same parent.
FALLBACK_LABEL = "N/A"

_ROOT = "topics"


def collect_labels(label_col: str) -> Column:
    """Aggregate the distinct non-null labels, unnormalized, into an array in code point order."""
    return F.sort_array(F.collect_set(label_col))


def group_subtopics(taxonomy_df: DataFrame) -> DataFrame:
    """Collect the ``subtopics`` for each ``topic_key``, grouping topics case-insensitively."""
    non_null = taxonomy_df.filter(F.col("topic").isNotNull())
    return non_null.groupBy(F.lower("topic").alias("topic_key")).agg(
        collect_labels("subtopic").alias("subtopics")
    )


def summarize_taxonomy(taxonomy_df: DataFrame) -> DataFrame:
    """Return the row count and candidate subtopics for each distinct spelling of a topic."""
    topics = taxonomy_df.groupBy("topic").agg(F.count("*").alias("n_rows"))
    return topics.join(
        group_subtopics(taxonomy_df), F.lower("topic") == F.col("topic_key")
    ).select(
        "topic",
        "n_rows",
        F.size("subtopics").cast("bigint").alias("n_subtopics"),
        F.array_join("subtopics", "|").alias("subtopics"),
    )


class Taxonomy:
    """Looks up each row's candidate labels in a table of ``(topic, subtopic)`` pairs."""

    def __init__(self, taxonomy_df: DataFrame):
        # Treat topics as children of a root node so that one aggregation covers both levels.
        topic = F.col("topic")
        subtopic = F.col("subtopic")
        stacked_levels = F.stack(
            F.lit(2), F.lit(_ROOT), topic, _topic_path(topic), subtopic
        )
        edges = taxonomy_df.select(stacked_levels.alias("key", "label"))
        labels = (
            edges.dropna().groupBy("key").agg(collect_labels("label").alias("value"))
        )
        self._labels_by_path = Lookup.of(labels)

    def bind(self, df: DataFrame, topics: Column) -> DataFrame:
        """Bind the lookup so ``df`` can resolve all topics and the subtopics of ``topics``."""
        return self._labels_by_path.bind(
            df, F.array_append(F.transform(topics, _topic_path), _ROOT)
        )

    def topics(self) -> Column:
        """Return an array of all topics."""
        return F.coalesce(self._labels_by_path.get(F.lit(_ROOT)), F.array())

    def subtopics(self, topic: Column) -> Column:
        """Return a possibly empty array of the subtopics of ``topic``, matched ignoring case."""
        return F.coalesce(self._labels_by_path.get(_topic_path(topic)), F.array())

    def offer_topics(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add :meth:`topics` as a column."""
        return self._labels_by_path.compute(
            df, F.lit([_ROOT]), **{output_col: self.topics()}
        )

    def offer_subtopics(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the :meth:`subtopics` of each row's ``primary_topic`` as a column."""
        topic = F.col("primary_topic")
        paths = F.array(_topic_path(topic))
        return self._labels_by_path.compute(
            df, paths, **{output_col: self.subtopics(topic)}
        )


def _topic_path(topic: Column) -> Column:
    return F.concat(F.lit(f"{_ROOT}/"), F.lower(topic))
