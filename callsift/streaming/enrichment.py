"""Incrementally enrich calls appended to a table or a change feed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from callsift.operators.changes import filter_valid_inserts
from callsift.plans.enrichment import (
    CALL_COLUMNS,
    PROCESSED_TABLE,
    EnrichFn,
    build_incremental_ddl,
    build_incremental_rows,
    store_enriched,
)
from callsift.sources.catalog import Database
from callsift.sources.dataset import rebalance_scan
from callsift.streaming.job import IncrementalJob, RunStatus
from callsift.streaming.tables import AppendTable

INCREMENTAL_TABLE = "processed_new_calls"


class IncrementalEnrichment(IncrementalJob):
    """Enriches new calls and appends them to a target table with a processing timestamp.

    Late calls are always accepted. Calls whose translation failed are dropped and not retried.
    ``make_enricher`` is called per batch, so each batch uses the current taxonomy and word lists;
    existing rows are not reprocessed. The ``copied`` columns are passed through, and ``ranged_by``
    optionally names one of them to range-partition the target by.
    """

    def __init__(
        self,
        source: DataFrame,
        make_enricher: Callable[[], EnrichFn],
        database: Database,
        table: str = INCREMENTAL_TABLE,
        copied: Sequence[str] = CALL_COLUMNS,
        ranged_by: str | None = None,
    ):
        self.target = AppendTable(
            database, table, build_incremental_ddl(source, copied), ranged_by
        )
        self._make_enricher = make_enricher
        self._database = database
        self._copied = copied
        super().__init__(source, self.target)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.target.holds(batch_id):
            return
        enriched_df = build_incremental_rows(
            self.new_calls(batch), self._make_enricher(), self._copied
        )
        self.target.append(enriched_df, batch_id)

    def new_calls(self, batch: DataFrame) -> DataFrame:
        """Return the rows of a micro-batch that need enrichment."""
        return rebalance_scan(batch)

    def skip_pending(self) -> RunStatus:
        """Advance the checkpoint past all data currently in the source without processing it."""
        return self.drain(lambda batch, batch_id: None)

    def backfill(self, table: str = PROCESSED_TABLE) -> RunStatus:
        """Enrich existing source data into the batch table and advance the checkpoint past it.

        The history is read as the stream's first micro-batch, so a file that lands concurrently is
        processed by either the backfill or a later run, never both. A separate batch read could
        not guarantee this.
        """

        def store_history(history: DataFrame, batch_id: int) -> None:
            if batch_id > 0:
                raise ValueError(
                    "a backfill needs a new stream without a limit on its batch size"
                )
            enrich = self._make_enricher()
            store_enriched(
                rebalance_scan(history), enrich, self._database, table, self._copied
            )

        status = self.drain(store_history)
        if status.ok and not self._database.has(table):
            store_history(
                self._database.spark.createDataFrame([], self._source.schema), 0
            )
        return status


class InsertEnrichment(IncrementalEnrichment):
    """Enriches the inserts in a change feed, deduplicating redelivered records."""

    def __init__(
        self,
        changes: DataFrame,
        make_enricher: Callable[[], EnrichFn],
        database: Database,
        table: str = INCREMENTAL_TABLE,
    ):
        copied = ("change_seq", *CALL_COLUMNS)
        super().__init__(
            changes, make_enricher, database, table, copied, ranged_by="change_seq"
        )

    def new_calls(self, batch: DataFrame) -> DataFrame:
        # Deduplicate against the target table to avoid unbounded streaming state.
        new_inserts = filter_valid_inserts(batch).join(
            self.target.near(batch), "change_seq", "left_anti"
        )
        return new_inserts.dropDuplicates(["change_seq"])
