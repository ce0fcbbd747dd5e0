"""Command-line interface: ``python -m callsift COMMAND --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from callsift.models.configured import MODEL_CONFIG_KEY, get_configured_model
from callsift.operators.classification import TopicClassifier
from callsift.plans import flows, loading
from callsift.plans.enrichment import PROCESSED_TABLE, EnrichFn, reclassify
from callsift.queries.index import get_all_queries
from callsift.reports.sentiment import rank_by_sentiment
from callsift.reports.stored import REPORTS, processed_calls
from callsift.session import build_session
from callsift.sources.catalog import Database
from callsift.sources.dataset import Dataset, rebalance_scan
from callsift.sources.exports import ExportFolder
from callsift.streaming.changes import merge_pending_changes
from callsift.streaming.enrichment import IncrementalEnrichment
from callsift.streaming.job import RunStatus
from callsift.streaming.loading import ExportFlow

MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:34} {query.__doc__.splitlines()[0]}")
        return 0
    settings = {MODEL_CONFIG_KEY: args.model} if args.model else {}
    return args.run(build_session(settings=settings), args) or 0


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query."""
    _write_or_show(get_all_queries()[args.name](spark, args.data), args.output)


def _load_transcripts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV exports into the transcript table and show counts by reject reason."""
    exports = ExportFolder(spark, args.exports)
    database = _database(spark, args)
    if args.quarantine:
        records = loading.load_with_quarantine(exports, database, reset=not args.append)
        _write_or_show(
            records.groupBy("reject_reason")
            .count()
            .withColumnRenamed("count", "n_records")
        )
    else:
        loading.load_exports(exports, database, reset=not args.append)
        files_by_status = database.read(loading.LOAD_HISTORY_TABLE).groupBy(
            "status", "reject_reason"
        )
        _write_or_show(files_by_status.count().withColumnRenamed("count", "n_files"))


def _enrich(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the processed table and report on it."""
    dataset = Dataset(spark, args.data)
    database = _database(spark, args)
    model = get_configured_model(spark)
    if args.exports:
        _write_or_show(
            flows.build_reports_from_exports(
                ExportFolder(spark, args.exports), dataset, database, model
            )
        )
    else:
        calls = (
            rebalance_scan(database.read(loading.TRANSCRIPTS_TABLE))
            if args.loaded
            else dataset.calls()
        )
        taxonomy = dataset.table("interaction_topics")
        processed = flows.enrich_table(calls, taxonomy, dataset, database, model=model)
        _write_or_show(rank_by_sentiment(processed, "primary_topic"))


def _process_new_transcripts(spark: SparkSession, args: argparse.Namespace) -> int:
    """Incrementally enrich transcripts that arrived since the last run."""
    dataset = Dataset(spark, args.data)
    database = _database(spark, args)

    def make_enricher() -> EnrichFn:
        model = get_configured_model(spark)
        return flows.build_enricher(
            dataset, model=model, task_description=None, database=database
        )

    files_per_batch = None if args.backfill else args.files_per_batch
    if args.exports:
        job = ExportFlow(
            ExportFolder(spark, args.exports), make_enricher, database, files_per_batch
        )
    else:
        job = IncrementalEnrichment(
            dataset.stream("call_transcripts", files_per_batch), make_enricher, database
        )
    return _report_status(job.backfill() if args.backfill else job.run_once())


def _merge(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge pending inserts, updates and deletes into the table of current calls."""
    dataset = Dataset(spark, args.data)
    database = _database(spark, args)
    changes = dataset.stream("transcript_changes")
    return _report_status(
        merge_pending_changes(
            dataset.calls(), changes, flows.build_enricher(dataset), database
        )
    )


def _report_status(status: RunStatus) -> int:
    print(status.message or "Nothing is pending.")
    return 0 if status.ok else 1


def _retry_missing_responses(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retry model requests whose responses are missing from the processed table."""
    model = get_configured_model(spark)
    if model is None:
        raise SystemExit(f"retry needs --model or the setting {MODEL_CONFIG_KEY}")
    database = _database(spark, args)
    enricher = flows.build_enricher(
        Dataset(spark, args.data), model=model, database=database
    )
    _write_or_show(
        rank_by_sentiment(flows.retry_failed(enricher, database), "primary_topic")
    )


def _discover_topics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload CSV exports and propose topics from a sample of their calls."""
    exports = ExportFolder(spark, args.exports)
    dataset = Dataset(spark, args.data)
    _write_or_show(
        flows.discover_topics_from_exports(exports, dataset, _database(spark, args))
    )


def _reclassify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reclassify the processed table using the current taxonomy and its keywords."""
    dataset = Dataset(spark, args.data)
    classifier = TopicClassifier(
        dataset.table("interaction_topics"), dataset.table("label_terms")
    )
    _write_or_show(reclassify(classifier, _database(spark, args)))


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report on calls that are already processed."""
    _write_or_show(
        REPORTS[args.name](processed_calls(_database(spark, args), args.tables)),
        args.output,
    )


def _database(spark: SparkSession, args: argparse.Namespace) -> Database:
    return Database(spark, args.database, args.location)


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="callsift", description="Analyse support calls on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Describe the ready-made queries.")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler, model=None)
        return command

    query = add_command("query", _run_query)
    load = add_command("load", _load_transcripts)
    enrich = add_command("enrich", _enrich)
    drain = add_command("drain", _process_new_transcripts)
    merge = add_command("merge", _merge)
    discover = add_command("discover", _discover_topics)
    retry = add_command("retry", _retry_missing_responses)
    relabel = add_command("reclassify", _reclassify)
    report = add_command("report", _run_report)

    for command in (query, enrich, drain, merge, discover, retry, relabel):
        command.add_argument(
            "--data", required=True, help="folder with the tables and word lists"
        )
    for command in (load, enrich, drain, merge, discover, retry, relabel, report):
        command.add_argument(
            "--database", required=True, help="database for the tables"
        )
        command.add_argument(
            "--location", help="the database's folder; by default the warehouse"
        )
    for command in (query, enrich, drain, retry):
        command.add_argument(
            "--model", help="language model to ask, as package.module:attribute"
        )
    for command in (query, report):
        command.add_argument("--output", help="new Parquet folder for the whole result")

    query.add_argument("name", choices=get_all_queries(), metavar="NAME")
    report.add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )
    report.add_argument(
        "--tables", nargs="+", default=[PROCESSED_TABLE], help="tables to cover"
    )
    for command in (load, discover):
        command.add_argument("--exports", required=True, help="folder of CSV files")
    load.add_argument(
        "--quarantine", action="store_true", help="refuse records, not whole files"
    )
    load.add_argument(
        "--append", action="store_true", help="keep the rows of earlier loads"
    )
    drain.add_argument(
        "--files-per-batch", type=int, help="save progress after so many files"
    )
    drain.add_argument(
        "--backfill", action="store_true", help="take the history as one batch"
    )
    source_group = enrich.add_mutually_exclusive_group()
    source_group.add_argument(
        "--loaded", action="store_true", help="take the calls that load has stored"
    )
    for command in (source_group, drain):
        command.add_argument(
            "--exports", help="take the calls from this folder of CSV files"
        )
    return parser
