"""Consolidation of topics from multiple discovery runs, given as distinct ``(run_id, topic)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.operators.components import connected_components
from callsift.operators.discovery import N_TOPICS
from callsift.operators.joins import join_skewed
from callsift.sources.scratch import materialize


def count_runs_per_topic(proposals: DataFrame) -> DataFrame:
    """Count the runs that proposed each ``topic``."""
    return proposals.groupBy("topic").agg(F.count("*").alias("n_runs"))


def consolidate_proposals(proposals: DataFrame, n_topics: int = N_TOPICS) -> DataFrame:
    """Return the topics proposed by the most runs, as ``(rank, topic, n_runs)``."""
    sort_order = [F.desc("n_runs"), "topic"]
    top_topics = count_runs_per_topic(proposals).orderBy(*sort_order).limit(n_topics)
    return top_topics.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("rank"), "*"
    )


def group_topic_families(proposals: DataFrame) -> DataFrame:
    """Cluster similar topics, returning ``(topic, n_runs, family, family_size, family_runs)``.

    Two topics are linked if the Jaccard similarity of their word sets is at least 0.5. A family is
    a connected component of the resulting graph, named after its most frequently proposed topic.
    """
    proposals = materialize(proposals, "proposals")
    topics = count_runs_per_topic(proposals).withColumn(
        "node", F.monotonically_increasing_id()
    )
    topics = materialize(topics, "wordings")
    members = connected_components(topics, _links(topics))

    families = members.groupBy("component").agg(
        F.min(F.struct(-F.col("n_runs"), "topic"))["topic"].alias("family"),
        F.count("*").alias("family_size"),
    )
    clustered = join_skewed(
        proposals, members.select("topic", "component"), ["topic"], ["run_id"]
    )
    run_counts = clustered.groupBy("component").agg(
        F.count_distinct("run_id").alias("family_runs")
    )
    family_stats = materialize(families.join(run_counts, "component"), "families")
    return join_skewed(members, family_stats, ["component"], ["node"]).drop(
        "component", "node"
    )


def _links(topics: DataFrame) -> DataFrame:
    """Build enough edges to connect every family, without pairwise comparison.

    Topics of a and b words that share a subset of s words are linked if a + b <= 3s. If two topics
    are linked through a subset, each is therefore also linked to the shortest topic containing it.
    One edge per topic and subset, at most 31 for five words, is enough to preserve connectivity.
    """
    words = F.sort_array(F.array_distinct(F.split("topic", " ")))
    topic_subsets = (
        topics.withColumn("words", words)
        .withColumn("subset", F.explode(_word_subsets(F.col("words"))))
        .select(
            "node",
            F.size("words").alias("length"),
            F.size("subset").alias("overlap"),
            F.array_join("subset", " ").alias("shared"),
        )
        .filter(F.col("length") <= 2 * F.col("overlap"))
    )
    shortest = topic_subsets.groupBy("shared").agg(
        F.min(F.struct("length", "node")).alias("hub"), F.count("*").alias("n_holders")
    )
    hubs = materialize(
        shortest.filter(F.col("n_holders") > 1).select("shared", "hub"), "hubs"
    )
    return (
        join_skewed(topic_subsets, hubs, ["shared"], ["node"])
        .filter(F.col("length") + F.col("hub.length") <= 3 * F.col("overlap"))
        .select("node", F.col("hub.node").alias("other"))
    )


def _word_subsets(words: Column) -> Column:
    masks = F.sequence(F.lit(1), F.pow(2, F.size(words)).cast("int") - 1)
    return F.transform(
        masks, lambda mask: F.filter(words, lambda _, i: F.getbit(mask, i) == 1)
    )
