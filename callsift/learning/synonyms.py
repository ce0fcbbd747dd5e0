"""Build a two-level taxonomy from topic proposals using distributional word similarity.

No model is required, and word order is ignored. If the runs propose "courier box" and "courier
customs" as well as "parcel box" and "customs on parcels", then "parcel" is interchangeable with
"courier" and "box" with "customs". All four are grouped under one topic, although some share no
word. A single shared word is insufficient, so "late delivery" and "late fee" remain separate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.operators.components import connected_components
from callsift.operators.joins import join_skewed
from callsift.operators.proposals import count_runs_per_topic
from callsift.operators.ranking import top_k_per_group
from callsift.operators.stop_words import StopWords
from callsift.sources.scratch import materialize

# Stop words that do not affect the meaning of a topic name.
GENERIC_TOPIC_WORDS = (
    "a about and complaint concern for in issue of on problem the to with"
)

# Additional filler words are learned. Each must occur in at least this share of distinct proposals.
FILLER_FRACTION = 0.05

# Minimum number of distinct proposals required to treat a word as a filler or a synonym.
MIN_SUPPORT = 2


def build_semantic_taxonomy(proposals: DataFrame) -> DataFrame:
    """Assign each distinct ``proposal``, with its ``n_runs``, to a ``topic`` and a ``subtopic``.

    Each proposal is normalized to its set of word stems, excluding fillers. Interchangeable words
    are clustered, and proposals that use the same clusters form a topic. Subtopics are split by the
    word from the topic's largest cluster, while words in smaller clusters are treated as synonyms.
    Topics and subtopics are named after their most frequent proposal.
    """
    stems = F.array_except(
        _stem_words(F.col("topic")), _stem_words(F.lit(GENERIC_TOPIC_WORDS))
    )
    stemmed = count_runs_per_topic(proposals).select(
        "topic", "n_runs", F.sort_array(stems)
    )
    stemmed = materialize(stemmed.toDF("proposal", "n_runs", "words"), "wordings")
    normalized = StopWords(_find_filler_words(stemmed)).remove(
        stemmed, F.col("words"), "essence"
    )
    keywords = F.when(F.size("essence") > 0, F.col("essence")).otherwise(
        F.array("proposal")
    )
    occurrences = normalized.select(
        "proposal", "n_runs", "essence", F.explode(keywords).alias("node")
    )
    occurrences = materialize(
        occurrences.withColumn("context", _join_without_word("essence", "node")), "uses"
    )

    nodes = occurrences.groupBy("node").agg(
        F.sum("n_runs").alias("votes"), F.count_distinct("context").alias("n_contexts")
    )
    nodes = materialize(nodes, "words")
    components = connected_components(nodes, _find_synonym_edges(occurrences, nodes))
    clusters = join_skewed(
        components, components.groupBy("component").count(), ["component"], ["node"]
    )
    keyed = join_skewed(
        occurrences, materialize(clusters, "families"), ["node"], ["proposal"]
    )
    keyed = keyed.groupBy("proposal", "n_runs").agg(
        F.array_join(F.sort_array(F.collect_set("component")), " ").alias("families"),
        F.max(F.struct("count", "component", "node"))["node"].alias("detail"),
    )
    taxonomy = _add_canonical_name(materialize(keyed, "keyed"), ["families"], "topic")
    taxonomy = _add_canonical_name(taxonomy, ["families", "detail"], "subtopic")
    return taxonomy.select("topic", "subtopic", "proposal", "n_runs")


def _stem_words(phrase: Column) -> Column:
    return F.split(
        F.regexp_replace(phrase, r"(?<=\p{L}{3})(?:ing|ed|es|e|(?<!s)s)\b", ""), " "
    )


def _join_without_word(words_col: str, word_col: str) -> Column:
    return F.array_join(F.array_remove(words_col, F.col(word_col)), " ")


def _find_filler_words(proposals: DataFrame) -> DataFrame:
    """Find frequent words that other runs omit from otherwise identical proposals."""
    occurrences = proposals.withColumn("term", F.explode("words"))
    occurrences = occurrences.select(
        "term", _join_without_word("words", "term").alias("rest")
    )
    phrase_counts = proposals.groupBy(F.array_join("words", " ").alias("rest")).count()
    is_frequent = F.col("n_uses") >= FILLER_FRACTION * proposals.count()
    return (
        join_skewed(occurrences, phrase_counts, ["rest"], ["term"], "left")
        .groupBy("term")
        .agg(F.count("*").alias("n_uses"), F.count("count").alias("n_optional"))
        .filter(is_frequent & (F.col("n_optional") >= MIN_SUPPORT))
    )


def _find_synonym_edges(occurrences: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return edges from each word to the most frequent word in at least half of its contexts."""
    contexts = (
        occurrences.filter(F.col("context") != "").select("context", "node").distinct()
    )
    contexts = materialize(
        join_skewed(contexts, nodes, ["node"], ["context"]), "contexts"
    )
    top_words = top_k_per_group(contexts, ["context"], [F.desc("votes"), "node"], 1)
    n_shared = F.col("count")
    return (
        join_skewed(
            contexts,
            top_words.selectExpr("context", "node AS other"),
            ["context"],
            ["node"],
        )
        .groupBy("node", "other", "n_contexts")
        .count()
        .filter((n_shared >= MIN_SUPPORT) & (2 * n_shared >= F.col("n_contexts")))
        .select("node", "other")
    )


def _add_canonical_name(df: DataFrame, keys: list[str], output_col: str) -> DataFrame:
    canonical = top_k_per_group(
        df, keys, [F.desc("n_runs"), F.length("proposal"), "proposal"], 1
    )
    return join_skewed(
        df,
        canonical.select(*keys, F.col("proposal").alias(output_col)),
        keys,
        ["proposal"],
    )
