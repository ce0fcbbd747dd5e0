"""A persistent cache of model responses that avoids paying for the same request twice."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.models.client import Model
from callsift.sources.catalog import Database
from callsift.sources.folders import Folder

RESPONSE_CACHE_TABLE = "model_answers"

# Broadcasting this many hashed keys takes about 32 MB.
MAX_BROADCAST_KEYS = 500_000

# Broadcasting the keys pays off once the cache holds more than this many responses per key.
RESPONSES_PER_BROADCAST_KEY = 4


def request_digest(request: Column, model: Model) -> Column:
    """Return the cache key: a SHA-256 digest of the full request, model name and model options."""
    model_config = F.lit(json.dumps([model.name, dict(model.options)], sort_keys=True))
    return F.sha2(F.concat(model_config, F.to_json(request)), 256)


def digest_join_key(digest: Column) -> Column:
    """Return a digest's first 128 bits, which identify a request at a quarter of the hex size."""
    return F.unhex(F.substring(digest, 1, 32))


@dataclass(frozen=True)
class ResponseCache:
    """A table of each ``reply`` keyed by ``digest``, with the ``run`` number that produced it.

    New responses are tagged with this cache's ``run``. Only one job may write to a folder at once.
    """

    folder: Folder
    run: int = 1

    @classmethod
    def of(cls, database: Database, table: str = RESPONSE_CACHE_TABLE) -> ResponseCache:
        """Open a cache table and register a new run, numbered after all runs started so far."""
        folder = database.folder_of(table)
        run = 1 + sum(name.startswith("_run-") for name in folder.names())
        folder.mark(f"_run-{run}")
        return cls(folder, run)

    def read(self, task: str | None = None) -> DataFrame:
        """Read the cached responses. If ``task`` is given, skip partitions of other tasks."""
        reader = self.folder.spark.read.schema("digest STRING, reply STRING, run INT")
        # List partitions explicitly: Spark treats two reads of one path as the same data, even if
        # responses were appended in between.
        partitions = [name for name in self.folder.names() if name.startswith("part=")]
        if task:
            partitions = [
                name for name in partitions if name.partition(".")[2] in ("", task)
            ]
        return reader.parquet(*((self.folder / name).path for name in partitions))

    def reader_for(self, keys_df: DataFrame, task: str) -> Callable[[], DataFrame]:
        """Return a function that reads the cached responses that may match ``keys_df``.

        ``keys_df`` must be materialized and have a ``key`` column from :func:`digest_join_key`.
        A retry or micro-batch needs only a small part of the cache. In that case a broadcast
        semi-join drops the other responses during the scan, before any shuffle.
        """

        def read_with_key() -> DataFrame:
            return self.read(task).withColumn("key", digest_join_key(F.col("digest")))

        n_keys = keys_df.count()
        if (
            n_keys > MAX_BROADCAST_KEYS
            or read_with_key().count() <= RESPONSES_PER_BROADCAST_KEY * n_keys
        ):
            return read_with_key
        key_hash = F.xxhash64("key")
        key_hashes_df = F.broadcast(keys_df.select(key_hash.alias("_listed")))
        return lambda: read_with_key().join(
            key_hashes_df, key_hash == F.col("_listed"), "left_semi"
        )

    def add(self, responses_df: DataFrame, task: str | None = None) -> None:
        """Atomically append the ``digest`` and ``reply`` of every response to the cache."""
        entries_df = responses_df.select(
            "digest", "reply", F.lit(self.run).alias("run")
        )
        partition = f"part={uuid.uuid4()}" + (f".{task}" if task else "")
        # Use zstd because Spark's default codec cannot compress hex digests at all.
        self.folder.publish(partition, entries_df, codec="zstd")
