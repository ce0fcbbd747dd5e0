"""Run incremental jobs on demand or on a schedule."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from callsift.messages import ERROR_PREFIX, SUCCESS_MESSAGE
from callsift.session import unless_set
from callsift.sources.scratch import scratch_scope
from callsift.streaming.tables import AppendTable

# Spark fires a trigger at multiples of its interval since the epoch: 00:00, 08:00 and 16:00 UTC.
SCHEDULE = "8 hours"

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


@dataclass(frozen=True)
class RunStatus:
    """The outcome of a run: ``ok``, ``skipped`` (no pending data) or ``error``."""

    status: str
    message: str | None = None
    batch_ids: tuple[int, ...] = ()
    error: Exception | None = None

    @property
    def ok(self) -> bool:
        return self.error is None

    def or_raise(self) -> RunStatus:
        """Raise the run's exception if it failed, otherwise return this status."""
        if self.error is not None:
            raise self.error
        return self


class IncrementalJob(ABC):
    """Passes each micro-batch to :meth:`process`. Offsets are committed only after it succeeds."""

    def __init__(self, source: DataFrame, target: AppendTable):
        self._spark = source.sparkSession
        self._source = source
        self._checkpoint = target.checkpoint()

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process and write one micro-batch. The same batch is replayed after a failure."""

    def has_work(self, batch: DataFrame) -> bool:
        return not batch.isEmpty()

    def run_once(self, after_write: Callable[[int], None] | None = None) -> RunStatus:
        """Process all pending data and stop. Failures are reported in the status, not raised.

        ``after_write`` is called with the id of each written batch before its offsets are
        committed, so notifications sent from it have at-least-once delivery.
        """

        def process_and_notify(batch: DataFrame, batch_id: int) -> None:
            self.process(batch, batch_id)
            if after_write:
                after_write(batch_id)

        return self.drain(process_and_notify)

    def start(self, every: str = SCHEDULE) -> StreamingQuery:
        """Process pending data now, then run on a schedule. Triggers with no data are no-ops."""
        return self._start(self.process, processingTime=every)

    def drain(self, process_batch: Callable[[DataFrame, int], None]) -> RunStatus:
        """Like :meth:`run_once`, but handle the pending batches with ``process_batch``."""
        completed_ids: list[int] = []
        batch_errors: list[Exception] = []

        def process_and_track(batch: DataFrame, batch_id: int) -> None:
            try:
                process_batch(batch, batch_id)
            except Exception as batch_error:
                batch_errors.append(batch_error)
                raise
            completed_ids.append(batch_id)

        # By default, Spark launches one listing task per pending file.
        listing_tasks = str(self._spark.sparkContext.defaultParallelism)
        try:
            with unless_set(self._spark, _LISTING_PARALLELISM_SETTING, listing_tasks):
                self._start(process_and_track, availableNow=True).awaitTermination()
        except Exception as query_error:
            error = batch_errors[0] if batch_errors else query_error
            return RunStatus(
                "error", f"{ERROR_PREFIX}{error}", tuple(completed_ids), error
            )
        return (
            RunStatus("ok", SUCCESS_MESSAGE, tuple(completed_ids))
            if completed_ids
            else RunStatus("skipped")
        )

    def _start(
        self, process_batch: Callable[[DataFrame, int], None], **trigger
    ) -> StreamingQuery:
        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self._spark):
                if self.has_work(batch):
                    process_batch(batch, batch_id)

        writer = self._source.writeStream.outputMode("update").foreachBatch(
            handle_batch
        )
        return writer.trigger(**trigger).start(checkpointLocation=self._checkpoint.path)
