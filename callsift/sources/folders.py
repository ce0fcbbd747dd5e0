"""Folder operations on any file system accessible to the cluster."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CODEC_SETTING = "spark.sql.parquet.compression.codec"


def get_text_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec, or zstd, which compresses text better than Snappy."""
    return spark.conf.get(CODEC_SETTING, None) or "zstd"


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop-compatible file system. It need not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def fresh(self, prefix: str) -> Folder:
        """Return a uniquely named subfolder, without creating it."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this folder."""
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self.hadoop()
        return fs.makeQualified(path).toString()

    def uri(self) -> str:
        """Like :meth:`absolute`, but percent-encoded, as libraries outside Hadoop expect."""
        fs, path = self.hadoop()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def size(self) -> int:
        """Return the size in bytes of the file at this path, or of all files under it."""
        fs, path = self.hadoop()
        return fs.getContentSummary(path).getLength()

    def create(self) -> Folder:
        fs, path = self.hadoop()
        fs.mkdirs(path)
        return self

    def mark(self, name: str) -> None:
        """Write an empty marker file to the folder, creating the folder if needed."""
        fs, marker_path = (self / name).hadoop()
        fs.create(marker_path).close()

    def names(self) -> list[str]:
        """List the names of the folder's direct children. A missing folder gives an empty list."""
        fs, path = self.hadoop()
        if not fs.exists(path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(path)]

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        codec: str | None = None,
    ) -> None:
        """Atomically write ``df`` as Parquet to the new subfolder ``name``.

        ``partition_by`` may name an integer column. If ``df`` is empty, an empty file is written
        to partition -1 so that the folder is still readable.

        Like Spark's streaming checkpoints, this relies on the file system's atomic rename.
        """
        staging = self.fresh("_draft")
        df.write.parquet(staging.path, partitionBy=partition_by, compression=codec)
        if partition_by and not any("=" in entry for entry in staging.names()):
            df.drop(partition_by).limit(0).write.parquet(
                (staging / f"{partition_by}=-1").path
            )
        fs, target = (self / name).hadoop()
        if fs.exists(target) or not fs.rename(staging.hadoop()[1], target):
            raise OSError(
                f"could not publish {target}; is another job writing to this table?"
            )
