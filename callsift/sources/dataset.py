"""Read a data folder's input tables, each stored as ``NAME.parquet``, with explicit schemas."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from callsift.schemas import INPUT_TABLES, WORD_LISTS
from callsift.sources.folders import Folder

# With this many splits per core, the scheduler balances the load without repartitioning.
SUFFICIENT_SPLITS_PER_CORE = 4

# A shuffle pays off once a split exceeds this multiple of the average row count per core.
MAX_SKEW_RATIO = 1.3

SMALL_WORD_LIST_BYTES = 2 * 2**20


def rebalance_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan if its splits are too few or too skewed to keep all cores busy.

    Text analysis costs far more per byte than Spark's split size assumes. Large inputs already
    have enough splits and are returned without a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = df.rdd.getNumPartitions()
    if n_splits >= SUFFICIENT_SPLITS_PER_CORE * n_cores or (
        n_splits >= n_cores and _is_balanced(df, n_cores)
    ):
        return df
    return df.repartition(n_cores)


def _is_balanced(df: DataFrame, n_cores: int) -> bool:
    # Splits are byte ranges, but each Parquet row group is assigned entirely to one split.
    row_counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(row_counts, default=0) <= MAX_SKEW_RATIO * math.ceil(
        sum(row_counts) / n_cores
    )


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a streaming reader that discovers files recursively, regardless of their age."""
    # By default Spark ignores a file dated more than a week before the newest one it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


@dataclass(frozen=True)
class Dataset:
    """The tables of :data:`callsift.schemas.INPUT_TABLES`; each may be a file or a folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table, coalescing a small word list to one partition to avoid later shuffles."""
        path = self.path(name)
        df = self.spark.read.schema(INPUT_TABLES[name]).parquet(path)
        if (
            name in WORD_LISTS
            and Folder(self.spark, path).size() <= SMALL_WORD_LIST_BYTES
        ):
            return df.coalesce(1)
        return df

    def calls(self) -> DataFrame:
        """Read the landing table of calls, rebalanced for text analysis."""
        return rebalance_scan(self.table("call_transcripts"))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as an append-only file stream."""
        reader = build_file_stream_reader(self.spark, files_per_batch).schema(
            INPUT_TABLES[name]
        )
        # A file stream accepts a single file only through a glob pattern, hence the braces.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")
