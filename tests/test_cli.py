"""Tests for the CLI, using synthetic calls and model replies."""

import json

import pytest

from callsift.cli import main
from callsift.messages import ERROR_PREFIX, SUCCESS_MESSAGE
from callsift.models.client import Model, create_sequential_client
from callsift.models.configured import MODEL_CONFIG_KEY
from tests.samples import WORD_LISTS, make_call
from tests.support import bag, land_file, write_dataset


def cheerful_answer(model, request):
    return (
        "0.9"
        if request.task == "sentiment"
        else json.dumps({"label": request.labels[0]})
    )


CHEERFUL = Model(lambda: create_sequential_client(cheerful_answer), "cheerful")
MUTE = Model(lambda: create_sequential_client(lambda model, request: ""), "mute")


@pytest.fixture
def model_option(spark):
    yield lambda name: ["--model", f"{__name__}:{name}"]
    spark.conf.unset(MODEL_CONFIG_KEY)


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "sound.csv").write_text("header\n2024-01-01,,,,,,the parcel is bad\n")
    (export_dir / "faulty.csv").write_text(
        "header\n2024-01-02,,,,,,the device\ntoo,few\n"
    )
    return ["--exports", str(export_dir)]


@pytest.fixture
def data(spark, tmp_path):
    tables = WORD_LISTS | {"call_transcripts": [make_call(1, "the parcel is terrible")]}
    return ["--data", write_dataset(tmp_path, tables)]


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("sentiment_by_topic ") for line in lines)
    assert all(line.endswith(".") for line in lines)


def test_query_writes_result_to_output_path(spark, data, tmp_path):
    output = str(tmp_path / "result")
    assert main(["query", "detect_language", *data, "--output", output]) == 0
    assert bag(spark.read.parquet(output)) == {(1, "en"): 1}


def test_enrich_prints_report(data, database, capsys):
    assert main(["enrich", *data, "--database", database.name]) == 0
    assert "|-0.75|Shipping|" in capsys.readouterr().out.replace(" ", "")


def test_drain_reports_status_via_exit_code(data, database, tmp_path, capsys):
    command = ["drain", *data, "--database", database.name]
    glossary_path = tmp_path / "glossary.parquet"
    original_bytes = glossary_path.read_bytes()
    glossary_path.write_bytes(b"corrupted on purpose")
    assert main(command) == 1
    assert capsys.readouterr().out.startswith(ERROR_PREFIX)
    glossary_path.write_bytes(original_bytes)
    assert [main(command), main(command)] == [0, 0]
    assert capsys.readouterr().out.splitlines() == [
        SUCCESS_MESSAGE,
        "Nothing is pending.",
    ]


def test_load_rejects_invalid_files_or_quarantines_bad_records(
    exports, database, capsys
):
    command = ["load", *exports, "--database", database.name]
    assert main(command) == 0
    assert "|refused|field_count|1|" in capsys.readouterr().out.replace(" ", "")
    assert main([*command, "--quarantine", "--append"]) == 0
    stored = bag(database.read("transcripts"), "transcript")
    assert stored == {("the parcel is bad",): 2, ("the device",): 1}


def test_loaded_exports_can_be_enriched(data, exports, database):
    assert main(["load", *exports, "--quarantine", "--database", database.name]) == 0
    assert main(["enrich", *data, "--loaded", "--database", database.name]) == 0
    stored = bag(database.read("processed_calls"), "primary_topic")
    assert stored == {("Shipping",): 1, ("Hardware",): 1}


def test_model_results_can_be_retried_and_reclassified(data, database, model_option):
    def read_results():
        return list(bag(database.read("processed_calls"), "sentiment", "primary_topic"))

    common_args = [*data, "--database", database.name]
    with pytest.raises(SystemExit, match="needs --model"):
        main(["retry", *common_args])
    main(["enrich", *common_args, *model_option("MUTE")])
    assert read_results() == [(None, None)]
    main(["retry", *common_args, *model_option("CHEERFUL")])
    assert read_results() == [(0.9, "Account")]
    main(["reclassify", *common_args])
    assert read_results() == [(0.9, "Shipping")]


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (["enrich"], "processed_calls"),
        (["drain", "--files-per-batch=1"], "processed_landed_calls"),
    ],
)
def test_exports_can_be_enriched_with_model(
    data, exports, database, model_option, command, table
):
    options = [*data, *exports, "--database", database.name, *model_option("CHEERFUL")]
    assert main([*command, *options]) == 0
    assert bag(database.read(table), "primary_topic") == {("Account",): 1}


def test_report_combines_backfilled_and_streamed_calls(
    spark, word_lists, database, tmp_path
):
    for name in WORD_LISTS:
        (tmp_path / f"{name}.parquet").symlink_to(word_lists.path(name))
    database_args = ["--database", database.name]
    output = str(tmp_path / "report")
    land_file(tmp_path, "call_transcripts", [make_call(1, "the parcel is terrible")])
    assert main(["drain", "--data", str(tmp_path), *database_args, "--backfill"]) == 0
    land_file(tmp_path, "call_transcripts", [make_call(2, "the parcel is bad")])
    assert main(["drain", "--data", str(tmp_path), *database_args]) == 0
    table_args = ["--tables", "processed_calls", "processed_new_calls"]
    assert (
        main(
            [
                "report",
                "sentiment_by_topic",
                *database_args,
                *table_args,
                "--output",
                output,
            ]
        )
        == 0
    )
    assert bag(spark.read.parquet(output)) == {(-0.63, "Shipping"): 1}
