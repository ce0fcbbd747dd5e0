"""Tests for reading and loading CSV exports. All files, including malformed ones, are synthetic."""

import datetime as dt
import gzip
import os
import random
from itertools import product

import pytest

from callsift.plans import loading
from callsift.plans.flows import build_reports_from_exports
from callsift.schemas import EXPORT_FIELDS, INPUT_TABLES
from callsift.session import unless_set
from callsift.sources import exports
from callsift.sources.dataset import Dataset
from callsift.sources.exports import ExportFolder
from callsift.streaming.loading import ExportFlow, ExportLoader
from tests.samples import EDGE_CASE_ROWS
from tests.support import bag, collect_by_key, get_physical_plan

HEADER = "day,lang,market,model,range,fault,text\n"


def make_csv_record(transcript="the parcel is late", day="2024-10-01", country="Malta"):
    return f"{day},en,{country},Kettle,Kitchen,,{transcript}\n"


def write(directory, files):
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())


def stop(*_):
    raise RuntimeError("stop")


@pytest.fixture
def folder(spark, tmp_path):
    return ExportFolder(spark, str(tmp_path), id_pattern=r"/(-?\d+)\.csv$")


def test_calls_round_trip_through_csv(
    spark, awkward_folder, tmp_path, folder, database
):
    calls_df = (
        Dataset(spark, awkward_folder).table("call_transcripts").select(*EXPORT_FIELDS)
    )
    lines = [
        ",".join(
            "" if value is None else '"' + str(value).replace('"', '""') + '"'
            for value in row
        )
        for row in calls_df.collect()
    ]
    write(
        tmp_path,
        {
            "a b/first%20.csv": HEADER + "\n".join(lines[::2]),
            "c/d/2.csv": HEADER + "\r\n".join(lines[1::2]),
        },
    )
    assert bag(loading.load_exports(folder, database), *EXPORT_FIELDS) == bag(calls_df)


def test_invalid_record_rejects_entire_file_and_reports_reason(
    tmp_path, folder, database
):
    write(
        tmp_path,
        {
            "1.csv": "\n" + HEADER + make_csv_record() + "\r\n" + make_csv_record(),
            "2.csv": HEADER
            + make_csv_record()
            + make_csv_record(day="2023-02-29")
            + "too,few\n",
            "3.csv": HEADER + make_csv_record() + make_csv_record(country="x" * 61),
            "4.csv": HEADER + make_csv_record() + make_csv_record("a,b"),
            "5.csv": HEADER + make_csv_record() + make_csv_record('"unclosed'),
            "6.csv": HEADER + make_csv_record('a "stray" quote'),
            "7.csv": HEADER,
        },
    )
    assert bag(loading.load_exports(folder, database), "file_id") == {(1,): 2}
    assert collect_by_key(
        database.read(loading.LOAD_HISTORY_TABLE), "file_id", "status", "reject_reason"
    ) == {
        1: ("loaded", None),
        2: ("refused", "bad_date"),
        3: ("refused", "too_long"),
        4: ("refused", "field_count"),
        5: ("refused", "quoting"),
        6: ("refused", "quoting"),
        7: ("loaded", None),
    }
    assert loading.load_exports(folder, database, reset=False).count() == 4
    assert loading.load_exports(folder, database).count() == 2


def test_quarantine_preserves_raw_invalid_records(tmp_path, folder, database):
    invalid_record = make_csv_record('"two\nlines"', day='""')
    write(
        tmp_path, {"1.csv": HEADER + ',"", x ,a\\b,,,\n' + invalid_record, "2.csv": '"'}
    )
    result_df = loading.load_with_quarantine(folder, database)
    assert set(bag(result_df)) == {
        (1, None, None, "", " x ", "a\\b", None, None, None),
        (1, "bad_date", *[None] * 7),
        (2, "quoting", *[None] * 7),
    }
    quarantined = collect_by_key(
        database.read(loading.QUARANTINE_TABLE), "file_id", "record_no", "content"
    )
    assert quarantined == {1: (2, invalid_record.removesuffix("\n")), 2: (0, None)}


@pytest.mark.parametrize("lines_per_chunk", [1, 3, exports.LINES_PER_CHUNK])
def test_chunked_reader_matches_whole_file_reader(
    spark, tmp_path, folder, monkeypatch, lines_per_chunk
):
    rng = random.Random(3)
    fragments = ["word ", ",", '""', "\n", "\r\n", "\n\n", "é🙂"]
    long_content = "".join(
        make_csv_record(
            '"' + "".join(rng.choices(fragments, k=rng.choice([0, 5, 200]))) + '"'
        )
        + rng.choice(["", "\n", "\r\n"])
        for _ in range(40)
    )
    files = {
        f"{file_id}.csv": content
        for file_id, _, _, content in EDGE_CASE_ROWS["transcript_files"][:25]
    }
    write(
        tmp_path,
        files
        | {"100.csv": long_content, "101.csv": long_content + 'a"b\n' + long_content},
    )
    whole_file_records = bag(folder.records())

    monkeypatch.setattr(exports, "MAX_WHOLE_FILE_BYTES", 0)
    monkeypatch.setattr(exports, "LINES_PER_CHUNK", lines_per_chunk)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 400)
    try:
        chunked_df = folder.records()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert bag(chunked_df) == whole_file_records
    assert sum(1 for row in whole_file_records if row[0] == 100) == 40


@pytest.mark.parametrize("large_strings", ["false", "true"])
def test_chunked_reader_handles_gzip_and_invalid_utf8(
    spark, tmp_path, folder, monkeypatch, large_strings
):
    content = HEADER + make_csv_record('"café\nau lait"') * 3
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content.encode()))
    # This file is intentionally not valid UTF-8.
    (tmp_path / "latin.csv").write_bytes(content.encode("latin-1"))
    whole_file_records = bag(folder.records())

    monkeypatch.setattr(exports, "MAX_WHOLE_FILE_BYTES", 0)
    monkeypatch.setattr(exports, "LINES_PER_CHUNK", 2)
    with unless_set(spark, "spark.sql.execution.arrow.useLargeVarTypes", large_strings):
        assert bag(folder.records()) == whole_file_records
    assert len(whole_file_records) == 8


def test_readers_agree_on_bom_and_trailing_line_endings(tmp_path, folder, monkeypatch):
    prefixes = ["", "\ufeff", '\ufeff"quoted",', "\ufeff\n"]
    suffixes = ["", "\r", "\n", "\r\n", "\r\r\n", "\n\r"]
    for n, (prefix, last_field, suffix) in enumerate(
        product(prefixes, ["bare", '"quoted"'], suffixes)
    ):
        content = (
            prefix
            + HEADER
            + make_csv_record()
            + make_csv_record(last_field).rstrip()
            + suffix
        ).encode()
        (tmp_path / f"{n}.csv").write_bytes(content)
        (tmp_path / f"{n}.csv.gz").write_bytes(gzip.compress(content))
    whole_file_records = bag(folder.records())
    monkeypatch.setattr(exports, "MAX_WHOLE_FILE_BYTES", 0)
    monkeypatch.setattr(exports, "LINES_PER_CHUNK", 2)
    assert bag(folder.records()) == whole_file_records


def test_large_files_respect_files_per_batch(tmp_path, folder, database, monkeypatch):
    monkeypatch.setattr(exports, "MAX_WHOLE_FILE_BYTES", 0)
    write(
        tmp_path,
        {"1.csv": HEADER + make_csv_record(), "2.csv": HEADER + make_csv_record()},
    )
    loader = ExportLoader(folder, database, files_per_batch=1)
    loader.run_once().or_raise()
    assert bag(loader.transcripts.read(), "batch_id") == {(0,): 1, (1,): 1}


def test_stream_skips_bulk_loaded_files(tmp_path, folder, database):
    write(tmp_path, {"1.csv": HEADER + make_csv_record()})
    loading.load_exports(folder, database)
    write(tmp_path, {"2.csv": HEADER + make_csv_record() + "\n" + make_csv_record()})
    loader = ExportLoader(folder, database)
    loader.run_once().or_raise()
    assert bag(loader.transcripts.read(), "file_id", "record_no") == {
        (2, 1): 1,
        (2, 2): 1,
    }


def test_gzip_file_with_large_uncompressed_size_is_read_in_chunks(
    tmp_path, folder, monkeypatch
):
    monkeypatch.setattr(exports, "MAX_WHOLE_FILE_BYTES", 1000)
    write(tmp_path, {"plain.csv": HEADER + make_csv_record() * 10})
    assert "Union" not in get_physical_plan(folder.records())
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress((HEADER + make_csv_record() * 100).encode())
    )
    records_df = folder.records()
    assert "Union" in get_physical_plan(records_df)
    assert records_df.filter(loading.is_valid_record()).count() == 110


def test_large_file_bypasses_whole_file_reader(tmp_path, folder, monkeypatch):
    monkeypatch.setattr(exports, "MAX_WHOLE_FILE_BYTES", 1000)
    gzip_path = tmp_path / "packed.csv.gz"
    gzip_path.write_bytes(gzip.compress((HEADER + make_csv_record() * 100).encode()))
    records_df = folder.records()
    # The chunks are already materialized. Corrupt the source file so that any other read fails.
    gzip_path.write_bytes(b"x" * gzip_path.stat().st_size)
    assert len(bag(records_df)) == 101


def test_large_field_does_not_cause_stack_overflow(frame):
    text = '"\n🙂,' * 200_000
    content = HEADER + make_csv_record('"' + text.replace('"', '""') + '"')
    files_df = frame(INPUT_TABLES["transcript_files"], [(1, "1.csv", None, content)])
    records_df = exports.validate_records(exports.split_files(files_df))
    assert collect_by_key(records_df, "record_no", "transcript") == {0: None, 1: text}


def test_each_landed_file_is_loaded_exactly_once(
    tmp_path, folder, database, monkeypatch
):
    monkeypatch.setattr(exports, "MAX_WHOLE_FILE_BYTES", 300)
    assert ExportLoader(folder, database).run_once().status == "skipped"
    write(
        tmp_path,
        {
            "1.csv": HEADER + make_csv_record(),
            "copy/1.csv": HEADER + make_csv_record(),
            "2.csv": '"',
        },
    )
    assert ExportLoader(folder, database).run_once(after_write=stop).status == "error"

    november_record = make_csv_record(day="2024-11-05")
    write(
        tmp_path,
        {
            "moved/1.csv": HEADER + november_record,
            "3.csv": HEADER + make_csv_record(),
            "4.csv": "",
        },
    )
    write(tmp_path, {"5.csv": HEADER + make_csv_record(day="") + november_record * 9})
    os.utime(tmp_path / "3.csv", (1, 1))
    loader = ExportLoader(folder, database)
    assert [loader.run_once().status for _ in range(2)] == ["ok", "skipped"]

    october = dt.date(2024, 10, 1)
    november = dt.date(2024, 11, 5)
    assert collect_by_key(
        loader.summary(), "file_id", "status", "n_rows", "first_date", "last_date"
    ) == {
        1: ("loaded", 1, october, october),
        2: ("refused", 0, None, None),
        3: ("loaded", 1, october, october),
        4: ("loaded", 0, None, None),
        5: ("loaded", 10, november, november),
    }


def test_same_filename_in_different_directories_is_distinct_by_default(
    spark, tmp_path, database
):
    write(
        tmp_path,
        {
            "10 é/17.csv": HEADER + make_csv_record(),
            "11/17.csv": HEADER + make_csv_record(),
            "a b/é%": "",
        },
    )
    loader = ExportLoader(ExportFolder(spark, str(tmp_path)), database)
    loader.run_once().or_raise()
    assert bag(loader.summary(), "status", "n_rows") == {
        ("loaded", 1): 2,
        ("loaded", 0): 1,
    }


def test_flow_recovers_from_failures_without_data_loss_or_duplicates(
    tmp_path, folder, database, enrich, monkeypatch
):
    write(
        tmp_path, {"1.csv": HEADER + make_csv_record() * 2 + make_csv_record("short")}
    )
    failing_flow = ExportFlow(folder, lambda: enrich, database)
    monkeypatch.setattr(failing_flow.loader.transcripts, "append", stop)
    assert failing_flow.run_once().status == "error"
    assert ExportFlow(folder, stop, database).run_once().status == "error"

    write(tmp_path, {"2.csv": HEADER + make_csv_record("colis perdu")})
    flow = ExportFlow(folder, lambda: enrich, database)
    assert [flow.run_once().status for _ in range(2)] == ["ok", "skipped"]
    assert bag(flow.enrichment.target.read(), "file_id", "secondary_topic") == {
        (1, "Late"): 2,
        (2, "Lost"): 1,
    }


def test_batch_flow_is_idempotent(tmp_path, folder, word_lists, database):
    write(
        tmp_path,
        {
            "1.csv": HEADER
            + make_csv_record("the parcel is bad") * 2
            + make_csv_record("colis perdu")
        },
    )
    for _ in range(2):
        assert [
            tuple(row)
            for row in build_reports_from_exports(
                folder, word_lists, database
            ).collect()
        ] == [
            ("topic", "Shipping", None, 3, -0.33),
            ("subtopic", "Shipping", "Lost", 1, 0.0),
            ("subtopic", "Shipping", "N/A", 2, -0.5),
        ]
