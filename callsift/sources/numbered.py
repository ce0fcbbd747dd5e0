"""Materialize wide rows once, then add columns to them or filter them without a shuffle.

Each row gets a unique row number, which is the bucketing key. Derived results are bucketed the
same way, so Spark can combine the two with a bucketed join.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.operators.joins import json_size_bytes
from callsift.sources.catalog import Database
from callsift.sources.scratch import scratch_folder

ROW_NUMBER = "_row_number"

BUCKETS_PER_CORE = 2

# Sizes are uncompressed, as held in task memory. An oversized bucket would spill on every join.
MAX_BUCKET_BYTES = 128 * 2**20

# Each task writes one file per bucket. Above this many buckets, repartitioning first is cheaper.
MAX_FILES_PER_TASK = 200

# Buckets up to this size use a shuffled hash join, which avoids sorting the wide rows.
MAX_HASHED_BUCKET_BYTES = 32 * 2**20


def store_with_row_numbers(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared scratch storage with a unique :data:`ROW_NUMBER` column."""
    min_buckets = BUCKETS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    numbered_df = rows.withColumn(ROW_NUMBER, F.monotonically_increasing_id())
    initial_buckets = min(min_buckets, MAX_FILES_PER_TASK)
    bucketed_df, size_bytes = _store_bucketed(numbered_df, initial_buckets)
    buckets = max(min_buckets, math.ceil(size_bytes / MAX_BUCKET_BYTES))
    if buckets > initial_buckets:
        bucketed_df, _ = _store_bucketed(bucketed_df, buckets)
    return bucketed_df.withMetadata(ROW_NUMBER, {"buckets": buckets})


def join_on_row_number(
    rows: DataFrame, found: DataFrame, how: str = "inner"
) -> DataFrame:
    """Bucket ``found`` and join it to ``rows``, derived from :func:`store_with_row_numbers`."""
    buckets = rows.schema[ROW_NUMBER].metadata["buckets"]
    bucketed_df, size_bytes = _store_bucketed(found, buckets)
    join_hint = (
        "shuffle_hash" if size_bytes <= buckets * MAX_HASHED_BUCKET_BYTES else "merge"
    )
    return rows.join(bucketed_df.hint(join_hint), ROW_NUMBER, how)


def _store_bucketed(rows: DataFrame, buckets: int) -> tuple[DataFrame, int]:
    """Write ``rows`` as a bucketed table and return it with its uncompressed size in bytes."""
    spark = rows.sparkSession
    if buckets > MAX_FILES_PER_TASK:
        rows = rows.repartition(buckets, ROW_NUMBER)
    folder = scratch_folder(spark, "buckets")
    # Bucketing requires a catalog table, but the entry can be dropped once the table is resolved.
    database = Database(
        spark, f"callsift_{uuid.uuid4().hex}", scratch_folder(spark, "names").path
    )
    try:
        table = database.qualify("numbered")
        writer = rows.write.bucketBy(buckets, ROW_NUMBER)
        writer.saveAsTable(table, "parquet", path=folder.absolute(), compression="zstd")
        bucketed_df = spark.table(table)
        return bucketed_df, json_size_bytes(bucketed_df)
    finally:
        spark.sql(f"DROP DATABASE {database.name} CASCADE")
