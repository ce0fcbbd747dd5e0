"""Idempotent sink tables that write each micro-batch exactly once, even when it is replayed."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.operators.joins import prune_by_key_range
from callsift.sources.catalog import Database, location
from callsift.sources.folders import Folder, get_text_codec
from callsift.sources.scratch import materialize

# Batch id of a table's initial load, which precedes the stream's first batch.
STARTING_BATCH = -1

# A key range is compacted into a full snapshot at most once per period of this many batches.
# The layout of existing tables depends on this value and on the two below.
BATCHES_PER_SNAPSHOT = 32

# Keys share a range if their leading bits match, or if they differ only in their trailing bits.
LEADING_BITS = 10
TRAILING_BITS = 20

# A table that is not range-partitioned is treated as this single range.
_DEFAULT_KEY_RANGE = 0


def key_range(key: str) -> Column:
    """Return the lower bound of the range containing an integer key. Null is treated as zero.

    Ranges widen as keys grow, which bounds the number of ranges without scanning the data.
    """
    value = f"coalesce(bigint({key}), 0L)"
    n_bits = f"length(bin({value} ^ shiftright({value}, 63)))"
    shift_bits = f"greatest({TRAILING_BITS}, {n_bits} - {LEADING_BITS})"
    return F.expr(f"shiftleft(shiftright({value}, {shift_bits}), {shift_bits})")


class AppendTable:
    """An append-only Parquet table, partitioned by ``batch_id``.

    If ``ranged_by`` names an integer column, the table is also partitioned by its
    :func:`key_range`. This suits ids that increase over time; hashed ids would produce many small
    files.

    The checkpoint of the stream that writes to the table is stored in the table's folder. Batch
    ids restart with a new checkpoint, so the two must always be moved or deleted together.
    """

    def __init__(
        self, database: Database, name: str, columns: str, ranged_by: str | None = None
    ):
        self._spark = database.spark
        self.name = database.qualify(name)
        self.folder = database.folder_of(name).create()
        self.ranged_by = ranged_by
        self._checkpoint = self.folder / "_checkpoint"
        partition_ddl = (
            "batch_id BIGINT, key_range BIGINT" if ranged_by else "batch_id BIGINT"
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) "
            f"USING parquet PARTITIONED BY ({partition_ddl}) {location(self.folder.path)}"
        )
        if existing_batch_ids := self.batch_ids():
            if bool(self._ranges_in(existing_batch_ids[-1])) != bool(ranged_by):
                raise ValueError(
                    f"{self.name} was stored with other partitions; use a new table"
                )
            self._spark.catalog.recoverPartitions(self.name)
        self.schema = self.read().drop("batch_id").schema

    def batch_ids(self) -> list[int]:
        """Return the ids of the stored batches, oldest first."""
        return _list_partition_values(self.folder, "batch_id")

    def partitions(self) -> dict[tuple[int, int], Folder]:
        """Map each ``(batch_id, key_range)`` partition to its folder, oldest first."""
        if not self.ranged_by:
            return {
                (n, _DEFAULT_KEY_RANGE): self.folder / f"batch_id={n}"
                for n in self.batch_ids()
            }
        partition_folders = {
            tuple(
                int(segment.partition("=")[2]) for segment in path.split("/")
            ): self.folder
            / path
            for (path,) in self._spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        return dict(sorted(partition_folders.items()))

    def ranges_of(self, rows: DataFrame) -> set[int]:
        """Return the key ranges that appending ``rows`` would write to."""
        if not self.ranged_by:
            return {_DEFAULT_KEY_RANGE}
        return {
            range_start
            for (range_start,) in rows.select(key_range(self.ranged_by))
            .distinct()
            .collect()
        }

    def is_within(self, ranges: Collection[int]) -> str:
        """Build a SQL predicate that prunes partitions outside the given key ranges."""
        if not ranges:
            return "false"
        return (
            f"key_range IN ({', '.join(f'{n}L' for n in ranges)})"
            if self.ranged_by
            else "true"
        )

    def checkpoint(self) -> Folder:
        """Return the checkpoint folder for the single stream that writes to this table."""
        if (
            not self._checkpoint.exists()
            and max(self.batch_ids(), default=STARTING_BATCH) >= 0
        ):
            raise ValueError(
                f"{self.name} holds batches that a new stream would take for its own"
            )
        return self._checkpoint

    def next_batch_id(self) -> int:
        """Return the next batch id for a non-streaming write."""
        if self._checkpoint.exists():
            raise ValueError(
                f"{self.name} is fed by a stream, which numbers its batches"
            )
        return max(self.batch_ids(), default=STARTING_BATCH) + 1

    def read(self) -> DataFrame:
        return self._spark.table(self.name).drop("key_range")

    def near(self, rows: DataFrame) -> DataFrame:
        """Read the rows of a ranged table that could join ``rows``, pruning other partitions."""
        pruned_df = self._spark.table(self.name).filter(
            self.is_within(self.ranges_of(rows))
        )
        return prune_by_key_range(pruned_df.drop("key_range"), rows, self.ranged_by)

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch is stored.

        Also registers its partitions in the catalog, in case a run stopped right after the write.
        """
        is_stored = (self.folder / f"batch_id={batch_id}").exists()
        if is_stored:
            self._list(batch_id)
        return is_stored

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch unless it already exists. Missing columns get their declared default."""
        if self.holds(batch_id):
            return
        defaults = {
            field.name: F.expr(field.metadata.get("CURRENT_DEFAULT", "NULL"))
            for field in self.schema
            if field.name not in rows.columns
        }
        typed_cols = [F.col(field.name).cast(field.dataType) for field in self.schema]
        rows = rows.withColumns(defaults).select(*typed_cols)
        if self.ranged_by:
            rows = rows.withColumn("key_range", key_range(self.ranged_by))
            rows = rows.sortWithinPartitions("key_range", self.ranged_by)
        partition_col = "key_range" if self.ranged_by else None
        self.folder.publish(
            f"batch_id={batch_id}", rows, partition_col, get_text_codec(self._spark)
        )
        self._list(batch_id)

    def _ranges_in(self, batch_id: int) -> list[int]:
        return _list_partition_values(self.folder / f"batch_id={batch_id}", "key_range")

    def _list(self, batch_id: int) -> None:
        specs = [f"batch_id = {batch_id}"]
        if self.ranged_by:
            specs = [
                f"{specs[0]}, key_range = '{n}'" for n in self._ranges_in(batch_id)
            ]
        if partition_clauses := " ".join(f"PARTITION ({spec})" for spec in specs):
            self._spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_clauses}"
            )


class KeyedTable:
    """A merge-on-read table with upserts and deletes by key, exposed as the view ``name``.

    Parquet files are immutable, and rewriting the whole table for every batch would be too
    expensive. Batches are instead appended to ``<name>_log``, and the view merges the latest row
    for each changed key with the last full snapshot.

    A ``ranged`` table is range-partitioned by its first key, with separate snapshots per range. A
    batch then reads and rewrites only the ranges that contain its keys.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        columns: str,
        keys: Sequence[str],
        ranged: bool = False,
    ):
        self._spark = database.spark
        self._view = database.qualify(name)
        self.keys = list(keys)
        log_ddl = f"{columns}, is_removed BOOLEAN"
        self.log = AppendTable(
            database, f"{name}_log", log_ddl, keys[0] if ranged else None
        )
        self._remember_view = partial(
            database.remember_view, name, f"{name}_log", self.keys
        )
        self._define_view()

    def read(self) -> DataFrame:
        return self._spark.table(self._view)

    def read_with_removed(self) -> DataFrame:
        """Return the latest row for every key, including tombstones flagged by ``is_removed``."""
        return self._spark.sql(self._newest_rows())

    def near(self, rows: DataFrame) -> DataFrame:
        """Return a subset of :meth:`read_with_removed` covering at least the keys in ``rows``."""
        if not self.log.ranged_by:
            return self.read_with_removed()
        return prune_by_key_range(
            self._in_ranges(self.log.ranges_of(rows)), rows, self.log.ranged_by
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the current, non-deleted rows whose keys occur in ``rows``."""
        active_df = self.near(rows).filter("NOT is_removed").drop("is_removed")
        return self._by_keys(active_df, rows, "left_semi")

    def added_up(self, increments: DataFrame) -> DataFrame:
        """Return updated totals for the keys in ``increments``, summing all non-key columns."""
        counter_cols = [name for name in increments.columns if name not in self.keys]
        if self.log.batch_ids():
            increments = materialize(increments, "increments")
            existing_totals = self.matching(increments).select(*increments.columns)
            increments = increments.unionByName(existing_totals)
        return increments.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in counter_cols)
        )

    def holds(self, batch_id: int) -> bool:
        is_stored = self.log.holds(batch_id)
        if is_stored:
            self._define_view()
        return is_stored

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch with one row per key. A row with ``is_removed`` true deletes its key."""
        if self.holds(batch_id):
            return
        if "is_removed" not in rows.columns:
            rows = rows.withColumn("is_removed", F.lit(False))
        snapshots = self._snapshots()
        if stale_ranges := {
            start
            for start, n in snapshots.items()
            if _snapshot_period(n) < _snapshot_period(batch_id)
        }:
            rows = materialize(rows, "batch")
            existing_df = self._in_ranges(stale_ranges & self.log.ranges_of(rows))
            unchanged_df = self._by_keys(existing_df, rows, "left_anti")
            rows = unchanged_df.unionByName(rows, allowMissingColumns=True)
        self.log.append(rows, batch_id)
        if self._snapshots() != snapshots:
            self._define_view()

    def superseded(self) -> list[Folder]:
        """Return obsolete partition folders that predate the latest snapshot of their key range."""
        snapshots = self._snapshots()
        partitions = self.log.partitions()
        return [
            folder
            for (batch_id, range_start), folder in partitions.items()
            if batch_id < snapshots[range_start]
        ]

    def _by_keys(self, existing_df: DataFrame, rows: DataFrame, how: str) -> DataFrame:
        keys_df = rows.select(*(F.col(key).alias(f"_{key}") for key in self.keys))
        return existing_df.join(
            keys_df, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys], how
        )

    def _in_ranges(self, ranges: Collection[int]) -> DataFrame:
        return self._spark.sql(self._newest_rows(self.log.is_within(ranges)))

    def _snapshots(self) -> dict[int, int]:
        """Map each key range to its latest snapshot: the first batch in its most recent period."""
        snapshots: dict[int, int] = {}
        for batch_id, range_start in self.log.partitions():
            if range_start not in snapshots or _snapshot_period(
                batch_id
            ) > _snapshot_period(snapshots[range_start]):
                snapshots[range_start] = batch_id
        return snapshots

    def _newest_rows(self, condition: str = "true") -> str:
        snapshots = self._snapshots()
        snapshot_id = snapshots.get(_DEFAULT_KEY_RANGE, STARTING_BATCH)
        if self.log.ranged_by and snapshots:
            map_entries = ", ".join(
                f"{range_start}L, {batch_id}"
                for range_start, batch_id in snapshots.items()
            )
            snapshot_id = f"coalesce(try_element_at(map({map_entries}), key_range), {STARTING_BATCH})"
        log_sql = f"SELECT * FROM {self.log.name} WHERE {condition}"
        changes_sql = f"{log_sql} AND batch_id > {snapshot_id}"
        columns = ", ".join(self.log.schema.names)
        return f"""
            SELECT {columns}
            FROM ({log_sql} AND batch_id = {snapshot_id}) AS stored LEFT ANTI JOIN ({changes_sql}) AS changed
                ON {" AND ".join(f"stored.{key} <=> changed.{key}" for key in self.keys)}
            UNION ALL
            SELECT {columns}
            FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY {", ".join(self.keys)} ORDER BY batch_id DESC) AS age
                FROM ({changes_sql}))
            WHERE age = 1
        """

    def _define_view(self) -> None:
        if snapshots := self._snapshots():
            self._remember_view(min(snapshots.values()))
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self._view} AS "
            f"SELECT * EXCEPT (is_removed) FROM ({self._newest_rows()}) WHERE NOT is_removed"
        )


def _list_partition_values(folder: Folder, column: str) -> list[int]:
    parts = (name.partition("=") for name in folder.names())
    return sorted(int(value) for key, _, value in parts if key == column)


def _snapshot_period(batch_id: int) -> int:
    return (batch_id - STARTING_BATCH) // BATCHES_PER_SNAPSHOT
