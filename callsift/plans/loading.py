"""Ingestion jobs for the transcript and taxonomy tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift import schemas
from callsift.operators.joins import join_skewed
from callsift.session import run_concurrently
from callsift.sources.catalog import Database
from callsift.sources.exports import ExportFolder
from callsift.sources.scratch import materialize, scratch_scope

TRANSCRIPTS_TABLE = "transcripts"
LOAD_HISTORY_TABLE = "load_history"
QUARANTINE_TABLE = "quarantine"
TAXONOMY_TABLE = "taxonomy"

LOADED, REFUSED = "loaded", "refused"

_STORED_COLUMNS = (*schemas.RECORD_KEY, *schemas.EXPORT_FIELDS)


def is_valid_record() -> Column:
    return (F.col("record_no") > 0) & F.col("reject_reason").isNull()


def stage_records(records: DataFrame) -> DataFrame:
    """Materialize the records so files are parsed once. Only rejected records keep raw text."""
    rejected_text = F.when(F.col("reject_reason").isNotNull(), F.col("record"))
    return materialize(records.withColumn("record", rejected_text), "records")


def get_file_statuses(records: DataFrame) -> DataFrame:
    """Return each file's load ``status`` and, if it was rejected, its first ``reject_reason``."""
    rejected_record_no = F.when(F.col("reject_reason").isNotNull(), F.col("record_no"))
    files = records.groupBy("file_id", "file_path").agg(
        F.min_by("reject_reason", rejected_record_no).alias("reject_reason")
    )
    return files.withColumn(
        "status", F.when(F.col("reject_reason").isNull(), LOADED).otherwise(REFUSED)
    )


def exclude_files(records: DataFrame, excluded_files: DataFrame) -> DataFrame:
    """Return the valid, typed records whose ``file_path`` is not in ``excluded_files``.

    Most files load, so the exclusion list is small enough to broadcast and the text is not shuffled.
    """
    flags = excluded_files.select("file_path", F.lit(True).alias("left_out"))
    joined = join_skewed(
        records.filter(is_valid_record()), flags, ["file_path"], ["record_no"], "left"
    )
    return joined.filter(F.col("left_out").isNull()).select(*_STORED_COLUMNS)


def load_exports(
    exports: ExportFolder, database: Database, *, reset: bool = True
) -> DataFrame:
    """Load all valid files and return the transcript table. Any error rejects the whole file.

    Every non-empty file is recorded in the load history, with the reason if it was rejected.
    If ``reset`` is false, rows are appended to those of earlier loads.
    """
    with scratch_scope(database.spark):
        records = stage_records(exports.records())
        file_statuses = materialize(get_file_statuses(records), "verdicts")
        database.create(TRANSCRIPTS_TABLE, schemas.TRANSCRIPT_SCHEMA, reset=reset)
        database.create(LOAD_HISTORY_TABLE, schemas.LOAD_HISTORY_SCHEMA, reset=reset)
        rejected_files = file_statuses.filter(F.col("status") == REFUSED)
        database.insert(TRANSCRIPTS_TABLE, exclude_files(records, rejected_files))
        database.insert(LOAD_HISTORY_TABLE, file_statuses)
    return database.read(TRANSCRIPTS_TABLE)


def load_with_quarantine(
    exports: ExportFolder, database: Database, *, reset: bool = True
) -> DataFrame:
    """Load valid records, and quarantine invalid ones with their file, record number and reason.

    A file with malformed quoting is quarantined as a single entry. Returns the union of both
    tables, in which only quarantined rows have a ``reject_reason``.
    """
    with scratch_scope(database.spark):
        records = stage_records(exports.records())
        database.create(TRANSCRIPTS_TABLE, schemas.TRANSCRIPT_SCHEMA, reset=reset)
        database.create(QUARANTINE_TABLE, schemas.QUARANTINE_SCHEMA, reset=reset)
        valid_records = records.filter(is_valid_record()).select(*_STORED_COLUMNS)
        invalid_records = records.filter(F.col("reject_reason").isNotNull()).select(
            "file_id",
            "file_path",
            "record_no",
            "reject_reason",
            F.col("record").alias("content"),
        )
        run_concurrently(
            database.spark,
            lambda: database.insert(TRANSCRIPTS_TABLE, valid_records),
            lambda: database.insert(QUARANTINE_TABLE, invalid_records),
        )
    rejected = database.read(QUARANTINE_TABLE).select("file_id", "reject_reason")
    loaded = database.read(TRANSCRIPTS_TABLE).drop("record_no")
    return rejected.unionByName(loaded, allowMissingColumns=True)


def seed_taxonomy(
    taxonomy_df: DataFrame, database: Database, table: str = TAXONOMY_TABLE
) -> DataFrame:
    """Store ``(topic, subtopic)`` pairs unmodified, dropping those with a label that is too long."""
    max_length = F.greatest(F.length("topic"), F.length("subtopic"), F.lit(0))
    database.create(table, schemas.TAXONOMY_SCHEMA)
    database.insert(
        table,
        taxonomy_df.filter(max_length <= schemas.LABEL_WIDTH).select(
            "topic", "subtopic"
        ),
    )
    return database.read(table)
