"""Incremental jobs that each stream a table until all available data has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callsift.plans.enrichment import Enricher
from callsift.sources.catalog import Database
from callsift.sources.dataset import Dataset
from callsift.streaming.changes import ChangeMergeJob, CurrentCalls, ChangeReportJob
from callsift.streaming.chats import ChatAssembler
from callsift.streaming.dashboards import NegativeAlerts, RunLedger, TopicDashboard
from callsift.streaming.enrichment import IncrementalEnrichment, InsertEnrichment


def enrich_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich new calls and append them to the target table with a processing timestamp."""
    data = Dataset(spark, folder)
    job = IncrementalEnrichment(
        data.stream("call_transcripts"),
        lambda: Enricher.from_dataset(data),
        Database.temporary(spark),
        copied=["interaction_id"],
    )
    job.run_once().or_raise()
    return job.target.read().drop("batch_id")


def enrich_inserted_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each insert in the change feed once, ignoring updates and deletes."""
    data = Dataset(spark, folder)
    job = InsertEnrichment(
        data.stream("transcript_changes"),
        lambda: Enricher.from_dataset(data),
        Database.temporary(spark),
    )
    job.run_once().or_raise()
    return job.target.read().drop("batch_id", "date_created", "country", "product")


def scheduled_run_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Track the backlog and data staleness of each run on an eight-hour schedule."""
    job = RunLedger(
        Dataset(spark, folder).stream("call_transcripts"), Database.temporary(spark)
    )
    job.run_once().or_raise()
    return job.table.read()


def stream_apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a change feed into the processed calls, handling duplicate and out-of-order events."""
    data = Dataset(spark, folder)
    calls = _init_current_calls(data, Database.temporary(spark))
    ChangeMergeJob(data.stream("transcript_changes"), calls).run_once().or_raise()
    return calls.read().drop("transcript", "translated_transcript")


def stream_report_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain sentiment per topic as calls are inserted, updated and deleted."""
    data = Dataset(spark, folder)
    database = Database.temporary(spark)
    calls = _init_current_calls(data, database)
    job = ChangeReportJob(data.stream("transcript_changes"), calls, database)
    job.run_once().or_raise()
    return job.report.read().select("primary_topic", "n_calls", "avg_sentiment_score")


def stream_topic_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a dashboard of daily volume and sentiment per topic, including late-arriving calls."""
    data = Dataset(spark, folder)
    enrich = Enricher.from_dataset(data)
    job = TopicDashboard(
        data.stream("call_transcripts"), enrich, Database.temporary(spark)
    )
    job.run_once().or_raise()
    return job.table.read().drop("n_scored", "sentiment_units")


def stream_negative_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a table of products whose calls are mostly negative in any seven-day window."""
    data = Dataset(spark, folder)
    score = Enricher.from_dataset(data, topics=False)
    job = NegativeAlerts(
        data.stream("call_transcripts"), score, Database.temporary(spark)
    )
    job.run_once().or_raise()
    return job.alerts.read()


def stream_assemble_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain one transcript per conversation, updating it as new turns arrive."""
    job = ChatAssembler(
        Dataset(spark, folder).stream("call_turns"), Database.temporary(spark)
    )
    job.run_once().or_raise()
    return job.transcripts.read()


def _init_current_calls(data: Dataset, database: Database) -> CurrentCalls:
    calls = CurrentCalls(Enricher.from_dataset(data), database)
    calls.seed(data.calls())
    return calls
