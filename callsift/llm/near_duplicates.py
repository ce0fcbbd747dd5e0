"""Near-duplicate detection: MinHash LSH finds candidates, and exact Jaccard similarity verifies them.

Candidate pairs are never materialized. Candidates are compared in *blocks* of bounded size, and
each block emits only the edges needed to connect its components:

1. Documents with identical shingle sets are linked directly, and only the smallest key proceeds.
2. LSH buckets with the same smallest key, their *leader*, are merged into one candidate group. This
   avoids comparing the same documents once per band.
3. A group is either one block or hash-partitioned into several, with the leader replicated to each.
   Any number of near copies is therefore linked in linear time.
4. A split group may have edges across blocks. Members with too many unique shingles to match any
   other are pruned. Those still outside the largest component are compared with all remaining members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.llm.batches import (
    to_list_array,
    to_struct_array,
    map_text_batches,
    broadcast_with_code,
    slice_by_bytes,
    sanitize_text,
)
from callsift.llm.components import find_min_id_components
from callsift.llm.minhash import CirculantMinHash, compute_band_keys, build_shingle_sets
from callsift.llm.sieve import split_by_bloom_filter
from callsift.sources.scratch import materialize

# Fixed overhead per document, in shingles, so block weight also bounds the documents per block.
DOCUMENT_WEIGHT = 2000

_MAX_MATRIX_CELLS = 2**21


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Sets of ``shingle_words``-word shingles are linked if their Jaccard similarity is at least
    ``percent`` percent. With the default ``bands`` and ``rows`` per band, the false negative rate is
    5 in a million at exactly 75 percent similarity, and under one in ten billion at 85 percent.
    ``block_weight`` is the number of shingles per block, and determines task memory usage.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    rows: int = 4
    block_weight: int = 1_000_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the integer ``key``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest key in the connected component, and that document is ``kept``.
    Null, empty and blank texts have no shingles and no edges. Texts are never truncated.
    Rows with the same key are all returned, and form one node with the union of their edges. A row
    may repeat any number of times, but the distinct texts of one key must fit in one task. A row
    with a null key has no edges, gets a null component and is kept. Other columns are ignored, and
    empty input gives an empty result.
    """
    texts = docs.select(
        F.col(key).cast("long").alias("node"), sanitize_text(text).alias("text")
    )
    sketches = materialize(_compute_sketches(texts, similarity), "sketches")
    valid_sketches = sketches.filter(
        F.col("node").isNotNull() & (F.col("n_shingles") > 0)
    )
    unique_sketches = valid_sketches.groupBy("fingerprint").agg(
        F.min("node").alias("node"),
        *(F.first(c).alias(c) for c in ("n_shingles", "buckets")),
    )
    unique_sketches = materialize(unique_sketches, "originals")
    canonical_nodes = unique_sketches.select(
        "fingerprint", F.col("node").alias("other")
    )
    exact_edges = valid_sketches.join(canonical_nodes, "fingerprint").select(
        "node", "other"
    )

    members = _find_candidate_groups(unique_sketches, similarity)
    candidates = texts.join(members.hint("shuffle_hash"), "node", "left_semi")
    texts = materialize(candidates.distinct(), "candidates")
    components = find_min_id_components(
        exact_edges.union(_links(_assign_blocks(members), texts, similarity))
    )
    split_members = members.filter(F.col("n_blocks") > 1)
    if not split_members.isEmpty():
        components = materialize(components, "components")
        matchable = split_members.join(
            _find_isolated_members(split_members, texts, similarity),
            "node",
            "left_anti",
        )
        block_pairs = _build_block_pairs(matchable, components, similarity)
        components = find_min_id_components(
            components.union(_links(block_pairs, texts, similarity))
        )

    component = F.coalesce("component", "node")
    return sketches.join(components, "node", "left").select(
        F.col("node").alias(key),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, with all their columns.

    Rows are also deduplicated on key and text, except that all rows with a null key are retained.
    Rows that a Bloom filter shows to be unaffected pass through without a shuffle.
    """
    results = find_near_duplicates(docs, similarity, key, text).dropna(subset=key)
    keep_flags = materialize(
        results.select(F.col(key).alias("node"), "kept"), "verdicts"
    )
    key_counts = keep_flags.groupBy("node", "kept").count()
    affected_keys = materialize(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1)), "affected"
    )
    dropped_keys = affected_keys.filter(~F.col("kept")).select(F.col("node").alias(key))
    unaffected, maybe_affected = split_by_bloom_filter(
        docs, F.col(key).cast("long"), affected_keys.select("node")
    )
    deduplicated = maybe_affected.join(
        dropped_keys.hint("shuffle_hash"), key, "left_anti"
    ).dropDuplicates([key, text])
    return unaffected.unionByName(deduplicated)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    bands = similarity.bands
    minhash = broadcast_with_code(texts, CirculantMinHash.draw(bands * similarity.rows))

    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(batch, similarity.shingle_words)
        band_keys = compute_band_keys(minhash.value.signatures(shingle_sets), bands)
        return to_struct_array(
            n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
            fingerprint=pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            buckets=to_list_array(band_keys.ravel(), np.full(len(shingle_sets), bands)),
        )

    schema = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    sketches = texts.select(
        "node", map_text_batches(sketch_batch, "text", schema).alias("sketch")
    )
    return sketches.select("node", "sketch.*")


def _find_candidate_groups(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``leader``, ``node``, ``n_shingles`` and the group's ``n_blocks`` for each member."""
    entries = sketches.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    shared_buckets = materialize(buckets.filter(F.col("n") > 1).drop("n"), "buckets")
    members = (
        entries.join(shared_buckets.hint("shuffle_hash"), "bucket")
        .drop("bucket")
        .distinct()
    )
    members = materialize(members, "members")
    block_counts = members.groupBy("leader").agg(
        _num_blocks(_total_weight(), similarity).alias("n_blocks")
    )
    return materialize(
        members.join(materialize(block_counts, "sizes"), "leader"), "groups"
    )


def _total_weight() -> Column:
    return F.sum(F.col("n_shingles") + DOCUMENT_WEIGHT)


def _num_blocks(weight: Column, similarity: SimilarityConfig) -> Column:
    return F.ceil(weight / similarity.block_weight)


def _block_index(blocks: str) -> Column:
    return F.pmod(F.xxhash64("leader", "node"), F.col(blocks))


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each ``node`` to one ``block`` of its group, and replicate the leader to all of them."""
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    is_leader = F.col("node") == F.col("leader")
    block_indices = F.when(is_leader, all_blocks).otherwise(
        F.array(_block_index("n_blocks"))
    )
    assignments = members.withColumn("place", F.explode(block_indices))
    return assignments.select(F.xxhash64("leader", "place").alias("block"), "node")


def _build_block_pairs(
    members: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair up blocks to cover all member pairs in a group, except within its largest component."""
    members = members.join(components, "node", "left")
    members = materialize(
        members.withColumn("component", F.coalesce("component", "node")), "left"
    )
    weights = members.groupBy("leader", "component").agg(
        _total_weight().alias("weight")
    )
    groups = weights.groupBy("leader").agg(
        F.max_by("component", F.struct("weight", "component")).alias("core"),
        _num_blocks(F.max("weight"), similarity).alias("core_blocks"),
        _num_blocks(F.sum("weight") - F.max("weight"), similarity).alias(
            "stray_blocks"
        ),
    )
    is_non_core = F.col("component") != F.col("core")
    num_non_core_blocks = F.col("stray_blocks")
    block_index = F.when(is_non_core, _block_index("stray_blocks"))
    block_index = block_index.otherwise(
        num_non_core_blocks + _block_index("core_blocks")
    )
    num_paired_blocks = num_non_core_blocks + F.when(
        is_non_core, F.col("core_blocks")
    ).otherwise(0)
    pair_key = F.xxhash64(
        "leader", F.least(block_index, "met"), F.greatest(block_index, "met")
    )
    return (
        members.join(
            materialize(groups.filter(num_non_core_blocks > 0), "unsettled"), "leader"
        )
        .withColumn("met", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .select(pair_key.alias("block"), "node")
    )


def _find_isolated_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members that share too few shingles with all others combined to match any of them.

    Pruning these avoids an all-pairs comparison of documents that only share a passage. Keys with
    multiple texts are never returned, because a per-key count does not bound any individual text.
    """
    nodes = materialize(
        members.groupBy("node").agg(F.max("n_shingles").alias("n")), "crowd"
    )
    num_shards = math.ceil(nodes.agg(F.sum("n")).first()[0] / similarity.block_weight)

    def shard_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingle_sets in _iter_shingled_batches(batches, similarity):
            set_indices, shingles = _build_inverted_index(shingle_sets)
            # Two occurrences prove that a shingle is shared, so avoid shuffling any more of them.
            keep_mask = np.ones(len(shingles), bool)
            keep_mask[2:] = shingles[2:] != shingles[:-2]
            set_indices = set_indices[keep_mask]
            shingles = shingles[keep_mask]
            shard_ids, shard_sizes = np.unique(
                (shingles >> 32) * num_shards >> 32, return_counts=True
            )
            yield pa.record_batch(
                {
                    "shard": shard_ids.view(np.int64),
                    "shingles": to_list_array(shingles.view(np.int64), shard_sizes),
                    "nodes": to_list_array(
                        batch["node"].take(set_indices), shard_sizes
                    ),
                }
            )

    def count_unique_shingles(shard: pa.Table) -> pa.Table:
        shingles, node_ids = (
            shard[c].combine_chunks().flatten() for c in ("shingles", "nodes")
        )
        _, first_indices, occurrences = np.unique(
            shingles, return_index=True, return_counts=True
        )
        distinct_ids, counts = np.unique(
            node_ids.take(first_indices[occurrences == 1]), return_counts=True
        )
        return pa.table({"node": distinct_ids, "own": counts})

    unique_counts = (
        texts.join(nodes.hint("shuffle_hash"), "node")
        .mapInArrow(
            shard_shingles, "shard bigint, shingles array<bigint>, nodes array<bigint>"
        )
        .groupBy("shard")
        .applyInArrow(count_unique_shingles, "node bigint, own bigint")
    )
    totals = (
        unique_counts.groupBy("node").agg(F.sum("own").alias("own")).join(nodes, "node")
    )
    isolated = totals.filter(
        100 * F.col("own") > (100 - similarity.percent) * F.col("n")
    )
    multi_text_nodes = texts.groupBy("node").count().filter(F.col("count") > 1)
    return isolated.join(
        multi_text_nodes.hint("shuffle_hash"), "node", "left_anti"
    ).select("node")


def _links(
    blocks: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges from each document to the smallest key in its verified component, per block."""

    def compare_within_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch, shingle_sets in _iter_shingled_batches(batches, similarity)
            for entry in zip(
                batch["block"].to_pylist(), batch["node"].to_pylist(), shingle_sets
            )
        )
        for _, block in groupby(entries, itemgetter(0)):
            _, keys, shingle_sets = zip(*block)
            nodes = np.array(keys)
            roots = nodes[
                _label_components(
                    _compute_jaccard_adjacency(shingle_sets, similarity.percent)
                )
            ]
            if (is_non_root := nodes != roots).any():
                yield pa.record_batch(
                    {"node": nodes[is_non_root], "other": roots[is_non_root]}
                )

    block_texts = texts.join(blocks.hint("shuffle_hash"), "node")
    sorted_texts = block_texts.repartition("block").sortWithinPartitions(
        "block", "node"
    )
    return sorted_texts.mapInArrow(compare_within_blocks, "node bigint, other bigint")


def _iter_shingled_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            yield batch[row_slice], build_shingle_sets(
                batch["text"][row_slice], similarity.shingle_words
            )


def _build_inverted_index(
    shingle_sets: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of set indices and shingles, sorted by shingle."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    return (
        np.repeat(np.arange(len(shingle_sets)), [len(s) for s in shingle_sets])[order],
        shingles[order],
    )


def _compute_jaccard_adjacency(
    shingle_sets: list[np.ndarray], threshold_percent: int
) -> np.ndarray:
    """Return a boolean matrix of the set pairs that meet the Jaccard threshold.

    Intersection sizes come from multiplying the shared-shingle incidence matrix by its transpose.
    """
    set_indices, shingles = _build_inverted_index(shingle_sets)
    is_repeat = np.zeros(len(shingles) + 1, bool)
    is_repeat[1:-1] = shingles[1:] == shingles[:-1]
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    num_columns = columns.max(initial=-1) + 1

    intersections = np.zeros((len(shingle_sets), len(shingle_sets)))
    chunk_width = max(_MAX_MATRIX_CELLS // len(shingle_sets), 1)
    for start in range(0, num_columns, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(shingle_sets), min(chunk_width, num_columns - start)), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        intersections += incidence @ incidence.T
    sizes = np.array([len(s) for s in shingle_sets])
    return (intersections > 0) & (
        100 * intersections
        >= threshold_percent * (sizes[:, None] + sizes - intersections)
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
