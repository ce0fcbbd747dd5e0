"""Incrementally ingest CSV exports and enrich the new rows."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift import schemas
from callsift.operators.ranking import top_k_per_group
from callsift.plans.enrichment import EnrichFn
from callsift.plans.loading import (
    LOAD_HISTORY_TABLE,
    LOADED,
    get_file_statuses,
    exclude_files,
    stage_records,
)
from callsift.sources.catalog import Database
from callsift.sources.dataset import build_file_stream_reader
from callsift.sources.exports import ExportFolder
from callsift.streaming.enrichment import IncrementalEnrichment
from callsift.streaming.job import IncrementalJob, RunStatus
from callsift.streaming.tables import AppendTable

# Finding empty files needs a full folder listing, so do it at run start and then at this interval.
LISTING_INTERVAL_SECONDS = 3600


class ExportLoader(IncrementalJob):
    """Loads each ``file_id`` once or rejects the whole file, recording the outcome in a history.

    Files already seen by a bulk load into the same database are skipped.
    """

    def __init__(
        self,
        exports: ExportFolder,
        database: Database,
        name: str = "landed_transcripts",
        files_per_batch: int | None = None,
    ):
        self.transcripts = AppendTable(database, name, schemas.TRANSCRIPT_SCHEMA)
        self.history = AppendTable(
            database, f"{name}_history", schemas.LOAD_HISTORY_SCHEMA
        )
        self._exports = exports
        self._database = database
        self._next_listing = 0.0
        super().__init__(exports.stream(files_per_batch), self.transcripts)

    # A batch of empty files has no rows, but the files must still be recorded in the history.
    def has_work(self, batch: DataFrame) -> bool:
        return True

    def drain(self, process_batch: Callable[[DataFrame, int], None]) -> RunStatus:
        self._next_listing = 0.0
        return super().drain(process_batch)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.transcripts.holds(batch_id):
            return
        seen_ids = (
            self.history.read().filter(F.col("batch_id") < batch_id).select("file_id")
        )
        if self._database.has(LOAD_HISTORY_TABLE):
            seen_ids = seen_ids.union(
                self._database.read(LOAD_HISTORY_TABLE).select("file_id")
            )
        if time.time() >= self._next_listing:
            batch = batch.unionByName(self._exports.empty_files())
            self._next_listing = time.time() + LISTING_INTERVAL_SECONDS
        records = stage_records(self._exports.records_of(batch))
        new_files = get_file_statuses(records).join(seen_ids, "file_id", "left_anti")
        # Write the history first and load according to it, so a replay loads the same files.
        self.history.append(
            top_k_per_group(new_files, ["file_id"], ["file_path"], 1), batch_id
        )
        batch_history = self.history.read().filter(F.col("batch_id") == batch_id)
        files = records.filter(F.col("record_no") == 0).select("file_path")
        excluded_files = files.join(
            batch_history.filter(F.col("status") == LOADED), "file_path", "left_anti"
        )
        self.transcripts.append(exclude_files(records, excluded_files), batch_id)

    def summary(self) -> DataFrame:
        """Return the load status, loaded row count and date range for each file in the history."""
        file_stats = (
            self.transcripts.read()
            .groupBy("file_id")
            .agg(
                F.count("*").alias("n_rows"),
                F.min("date_created").alias("first_date"),
                F.max("date_created").alias("last_date"),
            )
        )
        files = self.history.read().select("file_id", "status")
        return files.join(file_stats, "file_id", "left").fillna({"n_rows": 0})


class ExportFlow:
    """Pipeline from exports to the transcript and processed tables, with a checkpoint per stage."""

    def __init__(
        self,
        exports: ExportFolder,
        make_enricher: Callable[[], EnrichFn],
        database: Database,
        files_per_batch: int | None = None,
    ):
        self.loader = ExportLoader(exports, database, files_per_batch=files_per_batch)
        transcripts = self.loader.transcripts
        schema_ddl = f"file_id BIGINT, record_no BIGINT, {schemas.CALL_FIELDS}"
        reader = build_file_stream_reader(database.spark, files_per_batch).schema(
            schema_ddl
        )
        self.enrichment = IncrementalEnrichment(
            reader.parquet(transcripts.folder.path),
            make_enricher,
            database,
            table="processed_landed_calls",
            copied=(*schemas.RECORD_KEY, "date_created", "country", "product"),
        )

    def run_once(self) -> RunStatus:
        """Load pending files, then enrich pending rows, including any from an interrupted run."""
        return self._load_then(self.enrichment.run_once)

    def backfill(self) -> RunStatus:
        """Run the initial load: ingest all files in bulk and enrich them into the batch table.

        Both checkpoints advance past the backfilled data, so later runs process only new files.
        """
        return self._load_then(self.enrichment.backfill)

    def _load_then(self, run_enrichment: Callable[[], RunStatus]) -> RunStatus:
        load_status = self.loader.run_once()
        if not load_status.ok:
            return load_status
        enrichment_status = run_enrichment()
        return (
            load_status if enrichment_status.status == "skipped" else enrichment_status
        )
