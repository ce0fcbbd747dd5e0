"""Apply a change data capture (CDC) feed to the processed calls and their sentiment report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.operators.changes import compute_net_changes
from callsift.plans.enrichment import CALL_COLUMNS, EnrichFn, get_result_columns
from callsift.reports.sentiment import rollup_by_topic_and_subtopic
from callsift.sources.catalog import Database
from callsift.sources.dataset import rebalance_scan
from callsift.sources.scratch import materialize, scratch_scope
from callsift.streaming.dashboards import SentimentTotals
from callsift.streaming.job import IncrementalJob, RunStatus
from callsift.streaming.tables import STARTING_BATCH, KeyedTable

CURRENT_CALLS_TABLE = "current_calls"

_CURRENT_CALLS_SCHEMA = (
    "interaction_id BIGINT, last_change_seq BIGINT, date_created DATE, country STRING, "
    "product STRING, transcript STRING, original_language STRING, translated_transcript STRING, "
    "sentiment DOUBLE, primary_topic STRING, secondary_topic STRING"
)


class CurrentCalls(KeyedTable):
    """The latest state of each processed call. Only changed calls are enriched and written.

    A delete leaves a tombstone with its ``last_change_seq``, so older changes cannot restore it.
    Write through either :meth:`merge` or a single stream, since each assigns its own batch ids.
    Disable ``ranged`` if the ids are hashes, since every batch would then touch every key range.
    """

    def __init__(
        self,
        enrich: EnrichFn,
        database: Database,
        name: str = CURRENT_CALLS_TABLE,
        ranged: bool = True,
    ):
        super().__init__(
            database, name, _CURRENT_CALLS_SCHEMA, ["interaction_id"], ranged
        )
        self._enrich = enrich

    def seed(self, calls: DataFrame) -> None:
        """Enrich ``calls`` and write them as the initial load, unless already seeded."""
        if not self.holds(STARTING_BATCH):
            self.upsert(
                self._enrich(calls.select(*CALL_COLUMNS, "transcript")), STARTING_BATCH
            )

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of changes atomically and idempotently."""
        with scratch_scope(changes.sparkSession):
            self.upsert(self.effects_of(changes), self.log.next_batch_id())

    def effects_of(self, changes: DataFrame) -> DataFrame:
        """Return the rows to upsert: re-enriched changed calls and tombstones for deleted ones."""
        passthrough_cols = ("last_change_seq", "is_removed", *CALL_COLUMNS)
        net_changes = compute_net_changes(changes, self.near(changes)).select(
            *passthrough_cols, "transcript"
        )
        net_changes = materialize(net_changes, "changes")
        enriched_df = self._enrich(
            rebalance_scan(net_changes.filter(~F.col("is_removed")))
        )
        tombstones_df = net_changes.filter("is_removed").select(
            "interaction_id", "last_change_seq", "is_removed"
        )
        changed_df = enriched_df.select(
            *passthrough_cols, "transcript", *get_result_columns(enriched_df)
        )
        return changed_df.unionByName(tombstones_df, allowMissingColumns=True)


class ChangeMergeJob(IncrementalJob):
    """Applies a stream of changes to :class:`CurrentCalls`."""

    def __init__(self, changes: DataFrame, calls: CurrentCalls):
        super().__init__(changes, calls.log)
        self.calls = calls

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self.calls.holds(batch_id):
            self.calls.upsert(self.calls.effects_of(batch), batch_id)


class ChangeReportJob(ChangeMergeJob):
    """Merges changes and updates sentiment per topic by retracting old rows and adding new ones."""

    def __init__(
        self,
        changes: DataFrame,
        calls: CurrentCalls,
        database: Database,
        name: str = "topic_report",
    ):
        super().__init__(changes, calls)
        self.report = SentimentTotals(database, name, {"primary_topic": "STRING"})
        self.report.add(calls.read(), STARTING_BATCH)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.calls.holds(batch_id):
            return
        upserts_df = materialize(self.calls.effects_of(batch), "effects")
        report_cols = ("primary_topic", "sentiment")
        additions_df = upserts_df.filter(~F.col("is_removed")).select(
            *report_cols, F.lit(1).alias("times")
        )
        retractions_df = self.calls.matching(upserts_df).select(
            *report_cols, F.lit(-1).alias("times")
        )
        # Write the report first: a replay can read the old rows only until the calls are upserted.
        self.report.add(
            additions_df.unionByName(retractions_df), batch_id, F.col("times")
        )
        self.calls.upsert(upserts_df, batch_id)


def merge_pending_changes(
    calls: DataFrame, changes: DataFrame, enrich: EnrichFn, database: Database
) -> RunStatus:
    """Merge pending rows of the ``changes`` stream and stop. The first run seeds from ``calls``.

    The checkpoint and tombstones are stored in ``database``, so runs need no other shared state.
    """
    current_calls = CurrentCalls(enrich, database)
    current_calls.seed(calls)
    return ChangeMergeJob(changes, current_calls).run_once()


def report_on_merged(database: Database) -> DataFrame:
    """Return topic and subtopic sentiment for the merged table, with changed-call counts."""
    calls = database.read(CURRENT_CALLS_TABLE)
    report = rollup_by_topic_and_subtopic(calls, n_changed=F.count("last_change_seq"))
    return report.withColumnRenamed("level", "report")
