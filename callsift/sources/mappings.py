"""String-keyed lookup tables for Python code running on executors."""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable
from functools import cached_property, lru_cache
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.operators import joins
from callsift.sources.scratch import scratch_folder

LookupFn = Callable[[str], Any]

# Target shard size of a stored lookup table, and per-task LRU cache limits for shards and keys.
SHARD_BYTES = 2**19
CACHED_SHARDS = 128
MAX_CACHED_KEYS = 2**18


def build_lookup(lookup_df: DataFrame) -> LookupFn:
    """Build a function for use in tasks that returns a key's value, or None if the key is missing.

    ``lookup_df`` has a string key and one value per key. The table is broadcast if its measured
    size is small enough. Otherwise it is sharded to the shared scratch folder, which pyarrow must
    be able to open, so memory use stays bounded on both the driver and the executors.
    """
    spark = lookup_df.sparkSession
    lookup_df = lookup_df.toDF("key", "value").dropna(subset="key")
    size_bytes = joins.json_size_bytes(lookup_df)
    if size_bytes <= joins.MAX_BROADCAST_BYTES:
        broadcast_map = spark.sparkContext.broadcast(dict(lookup_df.collect()))
        return lambda key: broadcast_map.value.get(key)

    n_shards = math.ceil(size_bytes / SHARD_BYTES)
    folder = scratch_folder(spark, "mapping")
    sharded_df = lookup_df.withColumn("shard", F.crc32("key") % n_shards).repartition(
        "shard"
    )
    sharded_df.write.parquet(folder.path, partitionBy="shard")
    return _ShardedLookup(folder.uri(), n_shards)


class _ShardedLookup:
    """Loads a key's shard on demand. Caches are created lazily in the process that uses them."""

    def __init__(self, uri: str, n_shards: int):
        self._uri = uri
        self._n_shards = n_shards

    def __reduce__(self) -> tuple:
        return type(self), (self._uri, self._n_shards)

    def __call__(self, key: str) -> Any:
        return self._find(key)

    @cached_property
    def _find(self) -> LookupFn:
        fs, root = FileSystem.from_uri(self._uri)
        # An empty shard has no folder. Listing the root distinguishes that from a missing table.
        existing_shards = {
            entry.base_name for entry in fs.get_file_info(FileSelector(root))
        }

        @lru_cache(CACHED_SHARDS)
        def load_shard(name: str) -> dict[str, Any]:
            if name not in existing_shards:
                return {}
            return _as_dict(pq.read_table(f"{root}/{name}", filesystem=fs))

        @lru_cache(MAX_CACHED_KEYS)
        def lookup(key: str) -> Any:
            return load_shard(f"shard={zlib.crc32(key.encode()) % self._n_shards}").get(
                key
            )

        return lookup


def _as_dict(table: pa.Table) -> dict[str, Any]:
    values = table["value"].to_pylist()
    if pa.types.is_map(table["value"].type):
        values = [None if entries is None else dict(entries) for entries in values]
    return dict(zip(table["key"].to_pylist(), values))
