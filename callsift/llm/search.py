"""Exact top-k search by integer inner product, over a table of bit-sliced index blocks."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.llm.bit_slices import BitSlicedBlock
from callsift.operators.ranking import top_k_per_group
from callsift.session import register_pickle_by_value
from callsift.sources.scratch import materialize

INDEX_SCHEMA = (
    "block bigint, ids array<bigint>, lowest bigint, shape array<bigint>, slices binary"
)

# Sized so that the score accumulators for one query batch over one block fit in the CPU cache.
_QUERY_BATCH_SIZE = 8


def quantize(
    embeddings: DataFrame,
    scale: int = 64,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``id`` and ``vector``, with each component ``x`` quantized to ``floor(scale * x)``.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Duplicate
    ids keep the lexicographically smallest vector. Other columns are ignored.
    """
    values = F.col(vector_col).cast("array<double>")
    is_valid = F.col(key_col).isNotNull() & F.forall(
        values, lambda x: F.abs(x) < math.inf
    )
    quantized = F.transform(values, lambda x: F.floor(scale * x))
    by_id = embeddings.filter(is_valid).groupBy(F.col(key_col).cast("long").alias("id"))
    return by_id.agg(F.min(quantized).alias("vector"))


def build_index(vectors: DataFrame, block_rows: int = 8192) -> DataFrame:
    """Build an index over the output of :func:`quantize`, in blocks of about ``block_rows`` rows.

    Rows are hash-partitioned by id, so duplicate vectors do not skew block sizes. The result is an
    ordinary table with schema :data:`INDEX_SCHEMA` that can be written and read back.
    """

    def encode_block(rows: pa.Table) -> pa.Table:
        block = BitSlicedBlock.of(
            rows["id"].to_numpy(), _to_matrix(rows["vector"].combine_chunks())
        )
        record = {
            "block": rows["block"][0].as_py(),
            "ids": block.ids,
            "lowest": block.lowest,
            "shape": block.slices.shape,
            "slices": block.slices.tobytes(),
        }
        return pa.Table.from_pylist([record])

    register_pickle_by_value()
    assignments = vectors.withColumn(
        "block", _block_index(_num_blocks(vectors, block_rows))
    )
    return materialize(
        assignments.groupBy("block").applyInArrow(encode_block, INDEX_SCHEMA), "index"
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 20, queries_per_block: int = 512
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``id`` and ``score`` for each query's top ``k`` matches.

    ``queries`` come from :func:`quantize` and never match the row with their own id. Ties are broken
    by the smaller id. Shorter vectors are zero-padded. If there are fewer than ``k`` candidates, all
    are returned, so an empty index or query set gives no rows.

    Blocks of about ``queries_per_block`` queries are cross-joined with the index blocks. Each pair
    has bounded size and emits only its top ``k`` per query. Scores beyond 62 bits raise an error.
    """

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _search_block(row, k)
            for batch in batches
            for row in batch.to_struct_array()
        )

    register_pickle_by_value()
    num_index_blocks = (index.agg(F.max("block")).first()[0] or 0) + 1
    num_query_blocks = _num_blocks(queries, queries_per_block)
    query_blocks = queries.groupBy(_block_index(num_query_blocks).alias("query_block"))
    query_blocks = query_blocks.agg(
        F.collect_list(F.struct("id", "vector")).alias("queries")
    )
    # Block pairs are small but compute-heavy, so AQE must not coalesce their partitions.
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(4 * num_index_blocks * num_query_blocks, 16 * parallelism)
    join_keys = ["block", "query_block"]
    block_pairs = (
        index.withColumn("query_block", _explode_block_indices(num_query_blocks))
        .repartition(num_partitions, *join_keys)
        .join(
            query_blocks.withColumn(
                "block", _explode_block_indices(num_index_blocks)
            ).repartition(num_partitions, *join_keys),
            join_keys,
        )
    )
    candidates = block_pairs.mapInArrow(
        search_blocks, "query_id bigint, id bigint, score bigint"
    )
    top_k = top_k_per_group(candidates, ["query_id"], [F.desc("score"), "id"], k)
    return top_k.select("query_id", "rank", "id", "score")


def _search_block(block_pair: pa.StructScalar, k: int) -> pa.RecordBatch:
    slices = np.frombuffer(block_pair["slices"].as_py(), "<u8").reshape(
        block_pair["shape"].as_py()
    )
    block = BitSlicedBlock(
        block_pair["ids"].values.to_numpy(), block_pair["lowest"].as_py(), slices
    )
    query_ids, vectors = block_pair["queries"].values.flatten()
    query_ids, vectors = query_ids.to_numpy(), _to_matrix(vectors, slices.shape[1])
    batches = [
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in range(0, len(query_ids), _QUERY_BATCH_SIZE)
    ]
    results = [block.search(query_ids[batch], vectors[batch], k) for batch in batches]
    return pa.record_batch(
        [*map(np.concatenate, zip(*results))], ["query_id", "id", "score"]
    )


def _num_blocks(vectors: DataFrame, block_size: int) -> int:
    return max(math.ceil(vectors.count() / block_size), 1)


def _block_index(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_blocks))


def _explode_block_indices(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1).cast("long")))


def _to_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack the vectors as rows of a zero-padded matrix, truncated to ``width`` if given."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]
