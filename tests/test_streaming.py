"""Test incremental jobs across batches, failures and restarts. All call data is synthetic."""

import datetime as dt
import random
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import pytest

from callsift.messages import SUCCESS_MESSAGE
from callsift.operators.dialogue import assemble_transcripts
from callsift.plans.enrichment import PROCESSED_TABLE, Enricher
from callsift.schemas import INPUT_TABLES
from callsift.sources.dataset import Dataset
from callsift.streaming import tables
from callsift.streaming.changes import CurrentCalls, ChangeReportJob
from callsift.streaming.chats import ChatAssembler
from callsift.streaming.dashboards import NegativeAlerts, RunLedger, TopicDashboard
from callsift.streaming.enrichment import IncrementalEnrichment, InsertEnrichment
from tests.samples import EDGE_CASE_ROWS, MONDAY, NOON, make_call, make_change
from tests.support import bag, collect_by_key, land_file

CALLS = "call_transcripts"
CHANGES = "transcript_changes"
TURNS = "call_turns"
GOOD_PARCEL = "the parcel is good"
BAD_PARCEL = "the parcel is bad"
BAD_INVOICE = "the invoice is bad"

# Each ID starts a separate key range. A later batch contains one late-arriving ID and one new ID.
HISTORICAL_IDS = [number << tables.TRAILING_BITS for number in range(1, 13)]
LATE = HISTORICAL_IDS[1]
NEW = 2 * HISTORICAL_IDS[-1]


def stop(*_):
    raise RuntimeError("forced stop")


@pytest.fixture
def source(spark, tmp_path):
    return Dataset(spark, str(tmp_path))


@pytest.fixture
def other_ranges_unreadable(database, monkeypatch):
    """Force snapshots and return a context manager allowing only the LATE and NEW key ranges."""
    monkeypatch.setattr(tables, "BATCHES_PER_SNAPSHOT", 1)
    database_dir = Path(urlparse(database.folder.path).path)

    def list_unaffected_files():
        affected_partitions = (f"key_range={LATE}", f"key_range={NEW}")
        files = database_dir.glob("*/batch_id=*/key_range=*/*.parquet")
        return {file for file in files if file.parent.name not in affected_partitions}

    @contextmanager
    def corrupt_unaffected_files():
        original_contents = {
            file: file.read_bytes() for file in list_unaffected_files()
        }
        assert len(original_contents) >= len(HISTORICAL_IDS) - 1
        # Deliberately corrupt the files so that any attempt to read them fails.
        for file, content in original_contents.items():
            file.write_bytes(bytes(len(content)))
        yield
        assert list_unaffected_files() == original_contents.keys()
        for file, content in original_contents.items():
            file.write_bytes(content)

    return corrupt_unaffected_files


def test_runs_report_status_and_resume_without_duplicates(source, enrich, database):
    factory_calls = []

    def run_job(**hooks):
        job = IncrementalEnrichment(
            source.stream(CALLS), lambda: factory_calls.append(1) or enrich, database
        )
        result = job.run_once(**hooks)
        timestamps = collect_by_key(
            job.target.read(), "interaction_id", "processing_timestamp"
        )
        return result.status, result.message, timestamps

    land_file(source.folder, CALLS, [make_call(1, GOOD_PARCEL), make_call(2, "short")])
    status, message, initial_timestamps = run_job()
    assert (status, message, set(initial_timestamps)) == ("ok", SUCCESS_MESSAGE, {1})
    land_file(source.folder, CALLS, [])
    assert run_job() == ("skipped", None, initial_timestamps)

    land_file(
        source.folder,
        CALLS,
        [make_call(3, GOOD_PARCEL, date_created=dt.date(1999, 1, 1))],
    )
    assert run_job(after_write=stop)[:2] == (
        "error",
        "Error processing transcripts: forced stop",
    )
    status, _, final_timestamps = run_job()
    assert (status, set(final_timestamps), final_timestamps[1]) == (
        "ok",
        {1, 3},
        initial_timestamps[1],
    )
    assert final_timestamps[3] > final_timestamps[1]
    assert len(factory_calls) == 2


def test_scheduled_job_picks_up_new_files(source, enrich, database):
    land_file(source.folder, CALLS, [make_call(1, GOOD_PARCEL)])
    job = IncrementalEnrichment(source.stream(CALLS), lambda: enrich, database)
    assert job.skip_pending().ok
    query = job.start(every="100 milliseconds")
    try:
        land_file(source.folder, CALLS, [make_call(2, GOOD_PARCEL)])
        while not job.target.batch_ids():
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert bag(job.target.read(), "interaction_id") == {(2,): 1}


@pytest.mark.parametrize("history", [[1, 2], []])
def test_backfill_and_stream_process_each_call_exactly_once(
    source, enrich, database, history
):
    land_file(
        source.folder, CALLS, [make_call(call_id, GOOD_PARCEL) for call_id in history]
    )
    job = IncrementalEnrichment(source.stream(CALLS), lambda: enrich, database)
    job.backfill().or_raise()
    land_file(source.folder, CALLS, [make_call(3, GOOD_PARCEL)])
    assert job.backfill().status == "error"
    job.run_once().or_raise()
    assert bag(database.read(PROCESSED_TABLE), "interaction_id") == {
        (n,): 1 for n in history
    }
    assert bag(job.target.read(), "interaction_id") == {(3,): 1}


def test_each_run_uses_latest_taxonomy(source, frame, word_lists, database):
    database.replace("taxonomy", word_lists.table("interaction_topics"))
    land_file(source.folder, CALLS, [make_call(1, "the tariff")])
    job = IncrementalEnrichment(
        source.stream(CALLS),
        lambda: Enricher.from_dataset(word_lists, taxonomy=database.read("taxonomy")),
        database,
    )
    job.run_once().or_raise()
    database.insert("taxonomy", frame("topic STRING", [("Plans",)]))
    land_file(source.folder, CALLS, [make_call(2, "the tariff")])
    job.run_once().or_raise()
    assert collect_by_key(job.target.read(), "interaction_id", "primary_topic") == {
        1: None,
        2: "Plans",
    }


def test_deduplicates_inserts_within_and_across_batches(source, enrich, database):
    duplicate_insert = make_change(5, 1, "INSERT", GOOD_PARCEL)
    land_file(
        source.folder,
        CHANGES,
        [duplicate_insert, duplicate_insert, make_change(6, 1, "DELETE", GOOD_PARCEL)],
    )
    land_file(
        source.folder,
        CHANGES,
        [
            duplicate_insert,
            make_change(2, 1, "INSERT", BAD_PARCEL),
            make_change(7, 2, "INSERT", ""),
        ],
    )
    job = InsertEnrichment(
        source.stream(CHANGES, files_per_batch=1), lambda: enrich, database
    )
    assert job.run_once().or_raise().batch_ids == (0, 1)
    assert bag(job.target.read(), "change_seq", "interaction_id") == {
        (5, 1): 1,
        (2, 1): 1,
    }


def test_merge_writes_only_changed_calls_and_is_idempotent(frame, enrich, database):
    current_calls = CurrentCalls(enrich, database)
    current_calls.seed(
        frame(
            INPUT_TABLES[CALLS],
            [make_call(call_id, GOOD_PARCEL) for call_id in (1, 2, 3, 4)],
        )
    )
    change_rows = [
        make_change(2, 1, "UPDATE", BAD_INVOICE),
        make_change(1, 1, "DELETE"),
        make_change(3, 2, "UPDATE", "short"),
        make_change(4, 3, "DELETE", GOOD_PARCEL),
        make_change(5, 9, "DELETE"),
        make_change(6, 8, "UPDATE", BAD_PARCEL),
        make_change(7, 4, "delete"),
    ]
    changes_df = frame(INPUT_TABLES[CHANGES], change_rows)
    with pytest.raises(RuntimeError):
        CurrentCalls(stop, database).merge(changes_df)
    assert current_calls.read().count() == 4
    for _ in range(2):
        current_calls.merge(changes_df)
        value_columns = ("last_change_seq", "date_created", "sentiment")
        assert collect_by_key(
            current_calls.read(), "interaction_id", *value_columns
        ) == {
            1: (2, None, -0.5),
            4: (None, MONDAY, 0.5),
            8: (6, None, -0.5),
        }
    assert bag(current_calls.log.read(), "batch_id") == {(-1,): 4, (0,): 5}


def test_calls_and_report_handle_out_of_order_changes(
    source, frame, enrich, database, monkeypatch
):
    def create_job():
        current_calls = CurrentCalls(enrich, database)
        seed_rows = [
            make_call(1, GOOD_PARCEL),
            make_call(2, BAD_INVOICE),
            make_call(3, "no topic"),
        ]
        current_calls.seed(frame(INPUT_TABLES[CALLS], seed_rows))
        return ChangeReportJob(source.stream(CHANGES), current_calls, database)

    land_file(
        source.folder,
        CHANGES,
        [make_change(10, 2, "DELETE"), make_change(11, 1, "UPDATE", "tiny")],
    )
    failing_job = create_job()
    monkeypatch.setattr(failing_job.calls, "upsert", stop)
    assert failing_job.run_once().status == "error"

    stale_insert = make_change(9, 2, "INSERT", BAD_INVOICE)
    restoring_update = make_change(12, 1, "UPDATE", BAD_PARCEL)
    land_file(
        source.folder,
        CHANGES,
        [
            stale_insert,
            restoring_update,
            restoring_update,
            make_change(13, 3, "UPDATE", "so good"),
        ],
    )
    job = create_job()
    assert job.run_once().or_raise().batch_ids == (0, 1)
    assert collect_by_key(job.calls.read(), "interaction_id", "last_change_seq") == {
        1: 12,
        3: 13,
    }
    report = collect_by_key(
        job.report.read(), "primary_topic", "n_calls", "avg_sentiment_score"
    )
    assert report == {"Shipping": (1, -0.5), None: (1, 0.5)}


def test_late_calls_update_their_event_date_exactly_once(source, enrich, database):
    land_file(
        source.folder,
        CALLS,
        [make_call(1, GOOD_PARCEL), make_call(2, "nothing", date_created=None)],
    )
    job = TopicDashboard(source.stream(CALLS), enrich, database)
    assert job.run_once(after_write=stop).status == "error"
    land_file(
        source.folder,
        CALLS,
        [
            make_call(3, "the parcel is terrible"),
            make_call(4, "so bad", date_created=None),
        ],
    )
    job.run_once().or_raise()
    assert set(bag(job.table.read().drop("n_scored", "sentiment_units"))) == {
        (MONDAY, "Shipping", 2, 1, 1, -0.13),
        (None, None, 2, 0, 1, -0.25),
    }


def test_alert_is_retracted_when_later_calls_lower_negative_ratio(
    source, enrich, database
):
    land_file(
        source.folder,
        CALLS,
        [make_call(n, BAD_PARCEL, product=" Kettle") for n in range(3)],
    )
    job = NegativeAlerts(source.stream(CALLS), enrich, database)
    assert job.run_once(after_write=stop).status == "error"
    assert job.alerts.read().count() == 7

    call_dates = [MONDAY, MONDAY, MONDAY + dt.timedelta(2)]
    land_file(
        source.folder,
        CALLS,
        [
            make_call(9, GOOD_PARCEL, product="KETTLE", date_created=call_date)
            for call_date in call_dates
        ],
    )
    job.run_once().or_raise()
    assert set(bag(job.alerts.read())) == {
        ("kettle", MONDAY - dt.timedelta(days_back), 5, 3) for days_back in (5, 6)
    }


def test_run_ledger_aggregates_in_utc_without_double_counting(spark, source, database):
    four_pm = NOON + dt.timedelta(hours=4)
    day_before = MONDAY - dt.timedelta(1)
    two_days_before = MONDAY - dt.timedelta(2)
    land_file(
        source.folder,
        CALLS,
        [make_call(1, GOOD_PARCEL, date_created=day_before), make_call(2, None)],
    )
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        failing_job = RunLedger(source.stream(CALLS), database)
        assert failing_job.run_once(after_write=stop).status == "error"
        land_file(
            source.folder,
            CALLS,
            [make_call(3, GOOD_PARCEL, date_created=two_days_before)],
        )
        land_file(
            source.folder,
            CALLS,
            [make_call(4, GOOD_PARCEL, date_created=day_before, landed_at=four_pm)],
        )
        job = RunLedger(source.stream(CALLS), database)
        job.run_once().or_raise()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {tuple(row.values()) for row in job.table.read().toArrow().to_pylist()} == {
        (four_pm, 3, 2, 1, two_days_before),
        (four_pm + dt.timedelta(hours=8), 1, 1, 1, day_before),
    }


def test_chat_assembly_matches_batch_with_duplicate_and_out_of_order_turns(
    source, frame, database
):
    turns = random.Random(5).sample(
        EDGE_CASE_ROWS[TURNS] * 2, k=2 * len(EDGE_CASE_ROWS[TURNS])
    )
    for file_index in range(3):
        land_file(source.folder, TURNS, turns[file_index::3])
    job = ChatAssembler(source.stream(TURNS, files_per_batch=1), database)
    assert job.run_once(after_write=stop).status == "error"
    job.run_once().or_raise()
    expected_df = assemble_transcripts(frame(INPUT_TABLES[TURNS], turns))
    assert bag(job.transcripts.read()) == bag(expected_df)


def test_change_report_reads_only_affected_key_ranges(
    source, frame, enrich, database, other_ranges_unreadable
):
    current_calls = CurrentCalls(enrich, database)
    current_calls.seed(
        frame(
            INPUT_TABLES[CALLS],
            [
                make_call(call_id, GOOD_PARCEL)
                for call_id in [*HISTORICAL_IDS, LATE + 1]
            ],
        )
    )
    change_rows = [
        make_change(1, LATE, "UPDATE", BAD_INVOICE),
        make_change(2, NEW, "INSERT", BAD_INVOICE),
    ]
    land_file(source.folder, CHANGES, change_rows)
    job = ChangeReportJob(source.stream(CHANGES), current_calls, database)
    with other_ranges_unreadable():
        job.run_once().or_raise()
    expected = dict.fromkeys([*HISTORICAL_IDS, LATE + 1], 0.5) | {LATE: -0.5, NEW: -0.5}
    assert (
        collect_by_key(current_calls.read(), "interaction_id", "sentiment") == expected
    )
    report = collect_by_key(job.report.read(), "primary_topic", "n_calls")
    assert report == {"Shipping": len(HISTORICAL_IDS), "Billing": 2}


def test_insert_enrichment_reads_only_affected_key_ranges(
    source, enrich, database, other_ranges_unreadable
):
    land_file(
        source.folder,
        CHANGES,
        [make_change(seq, 1, "INSERT", GOOD_PARCEL) for seq in HISTORICAL_IDS],
    )
    job = InsertEnrichment(source.stream(CHANGES), lambda: enrich, database)
    job.run_once().or_raise()
    land_file(
        source.folder,
        CHANGES,
        [make_change(seq, 1, "INSERT", GOOD_PARCEL) for seq in (LATE, NEW)],
    )
    with other_ranges_unreadable():
        job.run_once().or_raise()
    expected = dict.fromkeys(HISTORICAL_IDS, 0) | {NEW: 1}
    assert collect_by_key(job.target.read(), "change_seq", "batch_id") == expected


def test_chat_assembly_reads_only_affected_key_ranges(
    source, database, other_ranges_unreadable
):
    def make_turns(conversation_ids, turn_number):
        turn_fields = {
            "turn": turn_number,
            "speaker": "Agent",
            "utterance": "Hello",
            "landed_at": NOON,
        }
        return [
            {"conversation_id": conversation_id, **turn_fields}
            for conversation_id in conversation_ids
        ]

    land_file(source.folder, TURNS, make_turns(HISTORICAL_IDS, 1))
    job = ChatAssembler(source.stream(TURNS), database)
    job.run_once().or_raise()
    land_file(source.folder, TURNS, make_turns([LATE, NEW], 2))
    with other_ranges_unreadable():
        job.run_once().or_raise()
    expected = dict.fromkeys([*HISTORICAL_IDS, NEW], 1) | {LATE: 2}
    assert (
        collect_by_key(job.transcripts.read(), "conversation_id", "n_turns") == expected
    )
