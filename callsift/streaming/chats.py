"""Assemble chat transcripts from turns that may be late, duplicated or corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.operators.dialogue import assemble_transcripts
from callsift.operators.joins import join_skewed
from callsift.schemas import INPUT_TABLES
from callsift.sources.catalog import Database
from callsift.streaming.job import IncrementalJob
from callsift.streaming.tables import AppendTable, KeyedTable

_KEY = "conversation_id"
_TRANSCRIPT_SCHEMA = (
    "conversation_id BIGINT, transcript STRING, n_turns BIGINT, n_missing BIGINT, "
    "last_landed_at TIMESTAMP"
)


class ChatAssembler(IncrementalJob):
    """Maintains one transcript per conversation, rebuilding those affected by each batch.

    Turns can arrive arbitrarily late, so a conversation can never be finalized. They are
    therefore stored in a table rather than in streaming state, which would grow unbounded.
    """

    def __init__(
        self, turns: DataFrame, database: Database, name: str = "chat_transcripts"
    ):
        self.transcripts = KeyedTable(
            database, name, _TRANSCRIPT_SCHEMA, [_KEY], ranged=True
        )
        self._turns = AppendTable(
            database, f"{name}_turns", INPUT_TABLES["call_turns"], _KEY
        )
        super().__init__(turns, self.transcripts.log)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._turns.append(batch, batch_id)
        turns = self._turns.read().filter(F.col("batch_id") == batch_id)
        if len(self._turns.batch_ids()) > 1:
            affected_keys = turns.select(_KEY).distinct()
            turns = join_skewed(
                self._turns.near(turns), affected_keys, [_KEY], ["turn", "landed_at"]
            )
        self.transcripts.upsert(assemble_transcripts(turns), batch_id)
