"""Incrementally maintained summary tables. Each batch upserts only the affected keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.scores import (
    is_negative,
    is_positive,
    mean_of_scaled_scores,
    to_scaled_score,
)
from callsift.functions.text import normalize_key, is_long_enough
from callsift.plans.enrichment import EnrichFn
from callsift.sources.catalog import Database
from callsift.sources.dataset import rebalance_scan
from callsift.sources.scratch import materialize
from callsift.streaming.job import SCHEDULE, IncrementalJob
from callsift.streaming.tables import KeyedTable

SECONDS_PER_DAY = 86_400


class SentimentTotals(KeyedTable):
    """Call volume and mean sentiment per key. ``keys`` maps column names to SQL types.

    The exact sum is stored with the mean, so rounding errors do not accumulate across batches.
    """

    def __init__(self, database: Database, name: str, keys: Mapping[str, str]):
        schema_ddl = ", ".join(
            f"{key} {sql_type}" for key, sql_type in keys.items()
        ) + (
            ", n_calls BIGINT, n_positive BIGINT, n_negative BIGINT, avg_sentiment_score DOUBLE, "
            "n_scored BIGINT, sentiment_units BIGINT"
        )
        super().__init__(database, name, schema_ddl, list(keys))

    def add(self, calls: DataFrame, batch_id: int, weight: Column | int = 1) -> None:
        """Add enriched calls with ``weight`` (-1 retracts). Keys left with no calls are deleted."""
        if self.holds(batch_id):
            return
        metrics = {
            "n_calls": F.lit(1),
            "n_positive": is_positive(),
            "n_negative": is_negative(),
            "n_scored": F.col("sentiment").isNotNull(),
            "sentiment_units": to_scaled_score(),
        }
        increments = calls.groupBy(*self.keys).agg(
            *(
                F.sum(F.coalesce(metric.cast("bigint"), F.lit(0)) * weight).alias(name)
                for name, metric in metrics.items()
            )
        )
        derived_cols = {
            "avg_sentiment_score": mean_of_scaled_scores(
                F.col("sentiment_units"), F.col("n_scored")
            ),
            "is_removed": F.col("n_calls") == 0,
        }
        self.upsert(self.added_up(increments).withColumns(derived_cols), batch_id)


class TopicDashboard(IncrementalJob):
    """Daily volume and sentiment per topic. Late calls update the row for their event date."""

    def __init__(
        self,
        calls: DataFrame,
        enrich: EnrichFn,
        database: Database,
        name: str = "daily_topics",
    ):
        self.table = SentimentTotals(
            database, name, {"date_created": "DATE", "primary_topic": "STRING"}
        )
        self._enrich = enrich
        super().__init__(calls.select("date_created", "transcript"), self.table.log)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self.table.holds(batch_id):
            self.table.add(self._enrich(rebalance_scan(batch)), batch_id)


class NegativeAlerts(IncrementalJob):
    """Flags products whose calls are mostly negative in any sliding window of ``days`` days.

    Counts are stored for all windows, so an alert is cleared if later calls bring the negative
    share below the threshold.
    """

    def __init__(
        self,
        calls: DataFrame,
        score: EnrichFn,
        database: Database,
        name: str = "negative_alerts",
        days: int = 7,
        min_negative: int = 3,
        min_percent: int = 60,
    ):
        schema_ddl = (
            "product STRING, window_start DATE, n_calls BIGINT, n_negative BIGINT"
        )
        keys = ["product", "window_start"]
        self.alerts = KeyedTable(database, name, schema_ddl, keys)
        self._windows = KeyedTable(database, f"{name}_windows", schema_ddl, keys)
        self._score = score
        self._days = days
        n_negative = F.col("n_negative")
        self._is_alarming = (n_negative >= min_negative) & (
            n_negative * 100 >= F.col("n_calls") * min_percent
        )
        normalized_df = calls.select(
            normalize_key("product").alias("product"), "date_created", "transcript"
        )
        super().__init__(normalized_df.dropna(), self._windows.log)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._windows.holds(batch_id):
            return
        daily_counts = (
            self._score(rebalance_scan(batch))
            .groupBy("product", "date_created")
            .agg(
                F.count("*").alias("n_calls"),
                F.count_if(is_negative()).alias("n_negative"),
            )
        )
        window_starts = F.array(
            *(F.date_sub("date_created", offset) for offset in range(self._days))
        )
        increments = daily_counts.withColumn(
            "window_start", F.explode(window_starts)
        ).drop("date_created")
        totals = materialize(self._windows.added_up(increments), "windows")
        # Write the alerts first: until the counts are written, a replay computes the same totals.
        self.alerts.upsert(
            totals.withColumn("is_removed", ~self._is_alarming), batch_id
        )
        self._windows.upsert(totals, batch_id)


def compute_run_backlog(calls: DataFrame, interval: str = SCHEDULE) -> DataFrame:
    """Compute the size and age of each scheduled run's backlog, from batch or streaming input.

    A call is assigned to the first run strictly after it landed. It is late if it was created more
    than one day before the run's UTC date.
    """
    run_at = F.col("window.end")
    run_day = F.floor(F.unix_seconds(run_at) / SECONDS_PER_DAY)
    is_valid = is_long_enough()
    return (
        calls.withColumn("window", F.window("landed_at", interval))
        .groupBy(run_at.alias("run_at"))
        .agg(
            F.count("*").alias("n_read"),
            F.count_if(is_valid).alias("n_kept"),
            F.count_if(is_valid & (run_day - F.unix_date("date_created") > 1)).alias(
                "n_late"
            ),
            F.min(F.when(is_valid, F.col("date_created"))).alias("oldest_date"),
        )
    )


class RunLedger(IncrementalJob):
    """Maintains :func:`compute_run_backlog` as a table.

    State grows by only three rows per day, so it is never evicted.
    """

    def __init__(self, calls: DataFrame, database: Database, name: str = "run_ledger"):
        schema_ddl = "run_at TIMESTAMP, n_read BIGINT, n_kept BIGINT, n_late BIGINT, oldest_date DATE"
        self.table = KeyedTable(database, name, schema_ddl, ["run_at"])
        super().__init__(compute_run_backlog(calls), self.table.log)

    # Spark commits aggregation state only if the batch is fully consumed, even on a replay.
    def has_work(self, batch: DataFrame) -> bool:
        return True

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.holds(batch_id):
            batch.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch, batch_id)
