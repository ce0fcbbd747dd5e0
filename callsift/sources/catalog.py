"""A database of Parquet tables in Spark's catalog.

All tables are external. Resetting or replacing one writes a new version folder and points the table
at it, so no data file is ever deleted and a failed replacement changes nothing. A session without a
persistent metastore recovers a table from its latest complete version, or from its partitions.
"""

from __future__ import annotations

import atexit
import re
import uuid
from collections.abc import Sequence
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from callsift.operators.ranking import get_latest_records
from callsift.sources.folders import Folder, get_text_codec
from callsift.sources.scratch import scratch_folder

_VERSION_PATTERN = re.compile(r"v\d{6}-[0-9a-f]{32}")
_COMPLETE_MARKER = "_COMPLETE"
_VIEW_MARKER = "_VIEW"


def quote_identifier(name: str) -> str:
    """Validate a database, table or column name and quote it for SQL."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"names may hold only letters, digits and underscores: {name!r}"
        )
    return f"`{name}`"


def location(path: str) -> str:
    """Build the escaped ``LOCATION`` clause for a path."""
    return "LOCATION '{}'".format(path.replace("\\", "\\\\").replace("'", "\\'"))


def to_ddl(df: DataFrame) -> str:
    """Return the schema of ``df`` as a DDL column list."""
    return ", ".join(f"{quote_identifier(name)} {dtype}" for name, dtype in df.dtypes)


def _has_node_local_warehouse(spark: SparkSession) -> bool:
    """Check whether a cluster would use the default warehouse, which is local to each node."""
    default_match = re.fullmatch(
        "file:.*/spark-warehouse/?", spark.conf.get("spark.sql.warehouse.dir")
    )
    return (
        bool(default_match) and spark.sparkContext.master.partition("[")[0] != "local"
    )


class Database:
    """Opens the database ``name``, creating it at ``path`` or in the warehouse if it is missing."""

    def __init__(self, spark: SparkSession, name: str, path: str | None = None):
        self.spark = spark
        self.name = name
        if (
            not path
            and _has_node_local_warehouse(spark)
            and not spark.catalog.databaseExists(name)
        ):
            raise ValueError(
                f"give {name} a location or a warehouse that all executors can reach"
            )
        location_clause = location(Folder(spark, path).absolute()) if path else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} {location_clause}"
        )
        self.folder = Folder(spark, spark.catalog.getDatabase(name).locationUri)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Database:
        """Create a database in the shared scratch folder that is dropped on process exit."""
        database = cls(
            spark,
            f"callsift_{uuid.uuid4().hex}",
            scratch_folder(spark, "database").path,
        )

        @atexit.register
        def drop_database() -> None:
            with suppress(Py4JError, PySparkException, OSError):
                SparkSession.active().sql(
                    f"DROP DATABASE IF EXISTS {database.name} CASCADE"
                )

        return database

    def qualify(self, table: str) -> str:
        return f"{quote_identifier(self.name)}.{quote_identifier(table)}"

    def folder_of(self, table: str) -> Folder:
        return self.folder / quote_identifier(table).strip("`").lower()

    def has(self, table: str) -> bool:
        return self._is_listed(table) or bool(self.versions(table))

    def versions(self, table: str) -> list[Folder]:
        """List the table's complete version folders, oldest first. Only the latest is needed."""
        table_folder = self.folder_of(table)
        folders = [
            table_folder / name
            for name in sorted(filter(_VERSION_PATTERN.fullmatch, table_folder.names()))
        ]
        return [folder for folder in folders if (folder / _COMPLETE_MARKER).exists()]

    def read(self, table: str) -> DataFrame:
        """Read the table's current state, including rows just appended by another application."""
        qualified_name = self.qualify(table)
        if not self._is_listed(table):
            table_folder = self.folder_of(table)
            if versions := self.versions(table):
                self.spark.catalog.createTable(
                    qualified_name, versions[-1].path, "parquet"
                )
            elif any("=" in partition for partition in table_folder.names()):
                # Leave catalog registration to the writing stream, which knows the column defaults.
                return self.spark.read.parquet(table_folder.path)
            elif views := [
                name.split(".")[1:]
                for name in table_folder.names()
                if name.startswith(_VIEW_MARKER)
            ]:
                snapshot_batch_id, log_table, *keys = max(
                    views, key=lambda view: int(view[0])
                )
                log_df = self.read(log_table).filter(
                    f"batch_id >= {int(snapshot_batch_id)}"
                )
                latest_df = get_latest_records(log_df, keys, "batch_id").filter(
                    "NOT is_removed"
                )
                return latest_df.drop("batch_id", "key_range", "is_removed")
        self.spark.catalog.refreshTable(qualified_name)
        return self.spark.table(qualified_name)

    def remember_view(
        self, table: str, log_table: str, keys: Sequence[str], snapshot_batch_id: int
    ) -> None:
        """Persist a view definition as a marker file, so that any process can read ``table``.

        The view holds the latest row per key in ``log_table``, from ``snapshot_batch_id`` onward.
        """
        self.folder_of(table).mark(
            ".".join([_VIEW_MARKER, str(snapshot_batch_id), log_table, *keys])
        )

    def attach(self, table: str, schema_ddl: str, path: str) -> None:
        """Register the Parquet data at ``path`` as a table. ``schema_ddl`` is a DDL column list."""
        qualified_name = self.qualify(table)
        if self._is_listed(table):
            self._check_external(table)
            self.spark.sql(f"DROP TABLE {qualified_name}")
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({schema_ddl}) USING parquet {location(path)}"
        )

    def create(self, table: str, schema_ddl: str, *, reset: bool = True) -> None:
        """Create an empty table. With ``reset=False``, an existing table keeps its rows."""
        versions = [] if reset else self.versions(table)
        version_folder = versions[-1] if versions else self._next_version(table)
        version_folder.mark(_COMPLETE_MARKER)
        self.attach(table, schema_ddl, version_folder.path)

    def insert(self, table: str, df: DataFrame) -> None:
        """Append by column name. Declared lengths are enforced; omitted columns get defaults."""
        statement = f"INSERT INTO {self.qualify(table)} BY NAME SELECT * FROM {{rows}}"
        self.spark.sql(statement, rows=df)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may derive from it, and return the new table."""
        is_registered = self._is_listed(table)
        if is_registered:
            self._check_external(table)
        version_folder = self._next_version(table)
        df.write.parquet(version_folder.path, compression=get_text_codec(self.spark))
        version_folder.mark(_COMPLETE_MARKER)
        if is_registered and self.read(table).dtypes == df.dtypes:
            self.spark.sql(
                f"ALTER TABLE {self.qualify(table)} SET {location(version_folder.path)}"
            )
        else:
            self.attach(table, to_ddl(df), version_folder.path)
        return self.read(table)

    def _is_listed(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualify(table))

    def _check_external(self, table: str) -> None:
        if self.spark.catalog.getTable(self.qualify(table)).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} is not an external table, so replacing it would lose data"
            )

    def _next_version(self, table: str) -> Folder:
        table_folder = self.folder_of(table)
        version_numbers = [
            int(name[1:7])
            for name in filter(_VERSION_PATTERN.fullmatch, table_folder.names())
        ]
        return table_folder.fresh(f"v{max(version_numbers, default=0) + 1:06}")
