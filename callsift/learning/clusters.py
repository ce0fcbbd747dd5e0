"""Cluster calls by shared terms using spherical k-means (Dhillon and Modha, 2001).

Centroids are stored as a table with one row per term rather than as in-memory vectors, so the
vocabulary can grow with the data without feature hashing or truncation. All sums use integers,
which makes the result independent of partitioning and keeps calls with identical terms together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.functions.scores import to_wide_decimal
from callsift.functions.text import tokens
from callsift.operators.joins import join_skewed
from callsift.operators.ranking import top_k_per_group
from callsift.operators.stop_words import StopWords
from callsift.sources.scratch import ScratchSteps, materialize

N_CLUSTERS = 8
CLUSTER_NAME_WORDS = 5

# Convergence normally takes far fewer iterations. The job fails rather than return unconverged clusters.
MAX_ITERATIONS = 500

# Convergence requires that nearly all calls are within the tolerance of their best cosine similarity
# and that few would be reassigned. Both are needed: on a large table, the random initial centroids
# are so similar that every call is within the tolerance for all of them.
TOLERANCE = 0.01
MIN_STABLE_FRACTION = 0.96
MAX_REASSIGNED_FRACTION = 0.1

# Fixed-point scale factors for call vectors and centroids.
_CALL_VECTOR_SCALE = 10**6
_CENTROID_SCALE = 10**12


def cluster_calls(
    calls: DataFrame,
    stop_words: StopWords,
    k: int = N_CLUSTERS,
    key: str = "interaction_id",
) -> DataFrame:
    """Return ``(key, n_terms, cluster, cluster_name)`` for each translated call.

    A call's terms are its distinct content words that occur in at least one other call. Clusters are
    numbered from 1 and named after their most frequent terms. Calls without terms get a null cluster.
    """
    tokenized = stop_words.remove(
        calls, F.array_distinct(tokens("translated_transcript")), "terms"
    )
    tokenized = materialize(tokenized.select(key, "terms"), "words")
    call_terms = tokenized.select(key, F.explode("terms").alias("term"))
    vocabulary = (
        call_terms.groupBy("term").count().filter(F.col("count") >= 2).select("term")
    )
    assignments = (
        join_skewed(call_terms, materialize(vocabulary, "vocabulary"), ["term"], [key])
        .groupBy(key)
        .agg(F.sort_array(F.collect_list("term")).alias("terms"))
        .withColumn("cluster", F.pmod(F.hash("terms"), F.lit(k)) + 1)
    )
    assignments = materialize(assignments, "members")

    # Keep two iterations: the last only confirms convergence, and the previous one is the result.
    scratch = ScratchSteps(calls.sparkSession, keep=2)
    for _ in range(MAX_ITERATIONS):
        with scratch.step():
            new_assignments = materialize(
                _reassign_clusters(assignments, k, key), "members"
            )
        if _has_converged(new_assignments):
            break
        assignments = new_assignments
    else:
        raise RuntimeError(
            f"the clusters have not settled after {MAX_ITERATIONS} iterations"
        )

    with_names = join_skewed(
        assignments,
        materialize(_build_cluster_names(assignments), "names"),
        ["cluster"],
        [key],
    )
    n_terms = F.size("terms").cast("bigint").alias("n_terms")
    clustered = with_names.select(key, n_terms, "cluster", "cluster_name")
    return tokenized.select(key).join(clustered, key, "left").fillna({"n_terms": 0})


def _has_converged(assignments: DataFrame) -> bool:
    gain = F.col("gain")
    counts = assignments.agg(
        F.count("*"), F.count_if(gain <= TOLERANCE), F.count_if(gain > 0)
    )
    n_calls, n_stable, n_reassigned = counts.first()
    return (
        n_stable >= MIN_STABLE_FRACTION * n_calls
        and n_reassigned <= MAX_REASSIGNED_FRACTION * n_calls
    )


def _reassign_clusters(assignments: DataFrame, k: int, key: str) -> DataFrame:
    """Assign each call to its nearest centroid and record the ``gain`` in cosine similarity."""
    call_terms = assignments.select(
        key, "cluster", F.size("terms").alias("n"), F.explode("terms").alias("term")
    )
    weight = (_CALL_VECTOR_SCALE / F.sqrt("n")).cast("bigint")
    centroid_cols = [f"centre_{cluster}" for cluster in range(1, k + 1)]
    sums = call_terms.groupBy("term").agg(
        *(
            F.sum(F.when(F.col("cluster") == cluster, weight).otherwise(0)).alias(c)
            for cluster, c in enumerate(centroid_cols, 1)
        )
    )
    sums = materialize(sums, "centres")
    norms = sums.agg(
        *(F.sqrt(F.sum(to_wide_decimal(F.col(c)) * F.col(c))) for c in centroid_cols)
    ).first()
    scales = {c: _CENTROID_SCALE / (norm or 1) for c, norm in zip(centroid_cols, norms)}
    centroids = sums.withColumns(
        {c: (F.col(c) * scales[c]).cast("bigint") for c in centroid_cols}
    )

    similarities = (
        join_skewed(call_terms, centroids, ["term"], [key])
        .groupBy(key, "cluster")
        .agg(
            F.collect_list("term").alias("terms"),
            F.array(*map(F.sum, centroid_cols)).alias("fits"),
        )
    )
    max_similarity = F.array_max("fits")
    scaled_gain = max_similarity - F.element_at("fits", F.col("cluster"))
    return similarities.select(
        key,
        "terms",
        F.array_position("fits", max_similarity).cast("int").alias("cluster"),
        (scaled_gain / (_CENTROID_SCALE * F.sqrt(F.size("terms")))).alias("gain"),
    )


def _build_cluster_names(assignments: DataFrame) -> DataFrame:
    term_counts = (
        assignments.withColumn("term", F.explode("terms"))
        .groupBy("cluster", "term")
        .count()
    )
    top_terms = top_k_per_group(
        term_counts, ["cluster"], [F.desc("count"), "term"], CLUSTER_NAME_WORDS
    )
    ranked_terms = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
    return top_terms.groupBy("cluster").agg(
        F.array_join(ranked_terms, " ").alias("cluster_name")
    )
