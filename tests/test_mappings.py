"""Test that executor-side lookups return the same values for broadcast and stored tables."""

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from callsift.models import inference, offline
from callsift.operators import joins
from callsift.sources import mappings
from callsift.sources.folders import Folder
from tests.support import collect_by_key


@pytest.fixture(
    params=[joins.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "stored"], autouse=True
)
def broadcast_limit(request, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", request.param)
    monkeypatch.setattr(mappings, "SHARD_BYTES", 50)


def test_lookup_finds_all_keys_and_returns_none_for_missing(frame, monkeypatch):
    monkeypatch.setattr(mappings, "CACHED_SHARDS", 2)
    weights = {f"wört{n}": n for n in range(40)} | {"": -1, "😀": -2}
    lookup = mappings.build_lookup(
        frame("term STRING, weight INT", [*weights.items(), (None, 9)])
    )
    assert {key: lookup(key) for key in weights} == weights
    assert {lookup(f"absent{n}") for n in range(200)} == {None}


def test_lookup_returns_none_for_empty_table(frame):
    assert mappings.build_lookup(frame("term STRING, weight INT", []))("any") is None


def test_lookup_returns_maps_as_dicts_from_path_with_special_chars(
    spark, frame, monkeypatch, tmp_path
):
    folder = Folder(spark, str(tmp_path / "100% shared"))
    monkeypatch.setattr(mappings, "scratch_folder", lambda *_: folder)
    keywords_df = frame("term STRING", [("parcel",)]).select(
        "term", F.expr("map('shipping', 2)")
    )
    lookup = mappings.build_lookup(keywords_df)
    assert lookup("parcel") == {"shipping": 2}
    assert b"shipping" not in cloudpickle.dumps(lookup)


def test_offline_model_output_is_independent_of_word_list_size(frame, word_lists):
    # Synthetic test data.
    calls_df = frame("transcript STRING", [("the parcel is bad",), ("colis perdu",)])
    enricher = inference.ModelEnricher.from_dataset(
        word_lists, offline.word_list_model(word_lists)
    )
    output_cols = (
        "translated_transcript",
        "sentiment",
        "primary_topic",
        "secondary_topic",
    )
    assert collect_by_key(enricher(calls_df), "transcript", *output_cols) == {
        "the parcel is bad": ("the parcel is bad", -0.5, "Shipping", "N/A"),
        "colis perdu": ("parcel lost", 0.0, "Shipping", "Lost"),
    }
