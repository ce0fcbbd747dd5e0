"""Tests for language detection, translation, sentiment and topics, using synthetic calls."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from callsift.operators import joins, lookup
from callsift.operators.classification import TextClassifier, TopicClassifier
from callsift.operators.custom import UdfLanguageDetector, register_text_function
from callsift.operators.language import LanguageDetector
from callsift.operators.taxonomy import Taxonomy
from callsift.operators.translation import GlossaryTranslator
from callsift.plans.enrichment import (
    PROCESSED_TABLE,
    RESULT_COLUMNS,
    Enricher,
    append_enriched,
    reclassify,
    store_enriched,
)
from callsift.queries.enrichment import enrich_interactions
from callsift.schemas import INPUT_TABLES
from callsift.sources.dataset import Dataset
from tests.samples import WORD_LISTS, make_call
from tests.support import bag, collect_by_key, land_file, get_physical_plan

CALLS_SCHEMA = INPUT_TABLES["call_transcripts"]
TAXONOMY_SCHEMA = INPUT_TABLES["interaction_topics"]

EXPECTED_ENRICHMENTS = {
    "123456": ("unknown", 0.0, None, None),
    "      ": ("unknown", 0.0, None, None),
    "Customer: the parcel is late\nAgent: that is terrible": (
        "en",
        -0.75,
        "Shipping",
        "Late",
    ),
    "Kunde: die Rechnung ist gut, Erstattung": ("de", 0.5, "Billing", "Refund"),
    "colis perdu": ("unknown", 0.0, "Shipping", "Lost"),
    "the device is not good": ("en", -0.5, "Hardware", "N/A"),
    "the device is not... never... BAD bad bad": ("en", -0.25, "Hardware", "N/A"),
    "die Rechnung ist nicht gut": ("de", -0.5, "Billing", "N/A"),
    "the invoice and the parcel": ("en", 0.0, "Billing", "N/A"),
    "the invoice is lost lost lost": ("en", 0.0, "Billing", "N/A"),
    'the account is "locked", good but bad': ("en", 0.0, "Account", "Locked"),
    "the der good good": ("de", 0.6667, None, None),
}


def test_enrichment_matches_expected_results(frame, enrich):
    enriched_df = enrich(
        frame("transcript STRING", [(text,) for text in EXPECTED_ENRICHMENTS])
    )
    columns = ("original_language", "sentiment", "primary_topic", "secondary_topic")
    assert collect_by_key(enriched_df, "transcript", *columns) == EXPECTED_ENRICHMENTS


def test_keeps_only_texts_over_five_code_points_and_preserves_duplicates(frame, enrich):
    texts = [None, "", "12345", "ééééé", "🙂" * 5, "🙂" * 6, "123456", "123456"]
    actual = bag(
        enrich(frame("transcript STRING", [(text,) for text in texts])), "transcript"
    )
    assert actual == {("🙂" * 6,): 1, ("123456",): 2}


def test_translation_replaces_only_glossary_words(frame):
    glossary = [
        ("A", "b c"),
        ("a", "z"),
        ("b", "never used twice"),
        (",", "comma"),
        ("x", None),
    ]
    translator = GlossaryTranslator(frame(INPUT_TABLES["glossary"], glossary))
    rows = [
        ("a,\r\n\tA7a  Ax🙂 x\\", "de"),
        ("a a", "en"),
        ("a", "unknown"),
        (None, "de"),
    ]
    translated_df = translator(
        frame("transcript STRING, original_language STRING", rows)
    )
    assert collect_by_key(translated_df, "transcript", "translated_transcript") == {
        "a,\r\n\tA7a  Ax🙂 x\\": "b c,\r\n\tb c7b c  Ax🙂 x\\",
        "a a": "a a",
        "a": "b c",
        None: None,
    }


def test_long_text_is_not_truncated(frame, enrich):
    text = "und wort " * 100_000 + "Rechnung nicht gut"
    row = enrich(frame("transcript STRING", [(text,)])).first()
    assert row.translated_transcript == "und wort " * 100_000 + "invoice not good"
    assert (row.sentiment, row.primary_topic) == (-0.5, "Billing")


def test_language_detection_requires_match_but_not_positive_score(frame):
    profiles = [
        ("b", "Minus", -2),
        ("b", "minus", -5),
        ("a", "zero", 0),
        (None, "none", 9),
    ]
    detector = LanguageDetector(frame(INPUT_TABLES["language_profiles"], profiles))
    expected = {
        "minus": "b",
        "minus zero": "a",
        "none": "unknown",
        "": "unknown",
        None: "unknown",
    }
    detected_df = detector(frame("transcript STRING", [(text,) for text in expected]))
    assert collect_by_key(detected_df, "transcript", "original_language") == expected


def test_subtopic_lookup_is_case_insensitive(frame):
    pairs = [
        ("Fees", "Late"),
        ("FEES", "Won't pay"),
        ("Fees", "Late"),
        ("Bare", None),
        (None, "X"),
    ]
    taxonomy = Taxonomy(frame(TAXONOMY_SCHEMA, pairs))
    df = frame("primary_topic STRING", [("fees",), ("Bare",), ("Other",), (None,)])
    candidates_df = taxonomy.offer_subtopics(
        taxonomy.offer_topics(df, "topics"), "subtopics"
    )
    topics = ["Bare", "FEES", "Fees"]
    assert collect_by_key(candidates_df, "primary_topic", "topics", "subtopics") == {
        "fees": (topics, ["Late", "Won't pay"]),
        "Bare": (topics, []),
        "Other": (topics, []),
        None: (topics, []),
    }


def test_empty_taxonomy_yields_null_labels(frame, word_lists):
    classifier = TopicClassifier(
        frame(TAXONOMY_SCHEMA, []), word_lists.table("label_terms")
    )
    labelled_df = classifier(
        frame("translated_transcript STRING", [("the parcel is late",)])
    )
    assert bag(labelled_df, "primary_topic", "topic_score", "secondary_topic") == {
        (None,) * 3: 1
    }


def test_classifier_uses_per_row_candidate_labels(frame, word_lists):
    text = "parcel parcel invoice"
    rows = [
        (1, text, ["Billing", "Shipping"]),
        (2, text, ["Billing", "Account"]),
        (3, text, ["Account", "N/A"]),
        (4, text, []),
        (5, None, ["Billing", "N/A"]),
    ]
    classifier = TextClassifier(word_lists.table("label_terms"), F.col("offer"))
    labelled_df = classifier(
        frame("id INT, text STRING, offer ARRAY<STRING>", rows), "text"
    )
    assert collect_by_key(labelled_df, "id", "label", "score") == {
        1: ("Shipping", 2),
        2: ("Billing", 1),
        3: ("N/A", None),
        4: (None, None),
        5: (None, None),
    }


def test_language_detection_supports_custom_udf(spark, frame, enrich):
    register_text_function(
        spark, "by_initial", lambda text: {"R": "de", "g": "en"}[text[0]], "?"
    )
    calls_df = frame("transcript STRING", [("Rechnung",), ("gut gut",), ("colis!",)])
    enriched_df = replace(enrich, detector=UdfLanguageDetector("by_initial"))(calls_df)
    assert collect_by_key(
        enriched_df, "original_language", "translated_transcript"
    ) == {
        "de": "invoice",
        "en": "gut gut",
        "?": "parcel!",
    }
    assert spark.sql("SELECT by_initial(CAST(NULL AS STRING))").first()[0] == "?"


def test_enrichment_is_single_jvm_stage_with_pushdown_and_column_pruning(
    spark, data_root, enrich
):
    calls_df = Dataset(spark, str(data_root / "sf0.001")).table("call_transcripts")
    negative_df = (
        enrich(calls_df)
        .filter("sentiment < 0 AND country = 'Malta'")
        .select("primary_topic")
    )
    plan = get_physical_plan(negative_df)
    assert not any(node in plan for node in ("Exchange", "Python", "Join"))
    assert "EqualTo(country,Malta)" in plan
    assert "ReadSchema: struct<country:string,transcript:string>" in plan
    # Tokenize once for language detection, once for translation, and once for sentiment and topics.
    assert plan.count("regexp_extract_all") == 3


@pytest.mark.parametrize("limit", ["MAX_INLINE_ENTRIES", "MAX_INLINE_BYTES"])
def test_lookup_falls_back_to_join_above_either_inline_limit(frame, monkeypatch, limit):
    entries_df = frame("key STRING, value INT", [("a", 1), ("b", 2), ("c", 3)])
    assert isinstance(lookup.Lookup.of(entries_df), lookup.InlineLookup)
    monkeypatch.setattr(lookup, limit, 2)
    assert isinstance(lookup.Lookup.of(entries_df), lookup.JoinedLookup)


@pytest.mark.parametrize("longest", [10, 60_000])
def test_lookup_supports_arbitrary_string_keys(frame, longest):
    keys = ["", '"', "\\", "\x00\n", "a,b", "🙂", "null", "x" * longest]
    entries_df = frame("key STRING, value STRING", [(key, f"]{key}[") for key in keys])
    lookup_table = lookup.Lookup.of(entries_df)
    key = F.col("key")
    result_df = lookup_table.compute(
        entries_df, F.array(key), found=lookup_table.get(key)
    )
    assert collect_by_key(result_df, "key", "found") == {
        key: f"]{key}[" for key in keys
    }


def test_inline_lookups_support_streaming(spark, tmp_path, enrich):
    land_file(tmp_path, "call_transcripts", [make_call(1, "colis perdu")])
    enriched_df = enrich(Dataset(spark, str(tmp_path)).stream("call_transcripts"))
    writer = enriched_df.writeStream.trigger(availableNow=True).format("parquet")
    output = str(tmp_path / "output")
    checkpoint = str(tmp_path / "checkpoint")
    writer.start(output, checkpointLocation=checkpoint).awaitTermination()
    assert bag(spark.read.parquet(output), "secondary_topic") == {("Lost",): 1}


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_joined_lookups_support_streaming_without_materializing_transcripts(
    spark, tmp_path, word_lists, enrich, monkeypatch, broadcast_bytes
):
    calls = [
        make_call(interaction_id, text)
        for interaction_id, text in enumerate([*EXPECTED_ENRICHMENTS, None])
    ]
    land_file(tmp_path, "call_transcripts", calls * 2)
    source = Dataset(spark, str(tmp_path))
    monkeypatch.setattr(lookup, "MAX_INLINE_ENTRIES", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    join_enricher = Enricher.from_dataset(word_lists)

    enriched_df = join_enricher(source.stream("call_transcripts"))
    writer = enriched_df.writeStream.trigger(availableNow=True).format("parquet")
    output = str(tmp_path / "output")
    checkpoint = str(tmp_path / "checkpoint")
    writer.start(output, checkpointLocation=checkpoint).awaitTermination()
    batch_df = source.table("call_transcripts")
    assert bag(spark.read.parquet(output)) == bag(enrich(batch_df))
    input_files = {
        path for path in join_enricher(batch_df).inputFiles() if "/lookup-" not in path
    }
    assert input_files == set(batch_df.inputFiles())


def test_store_overwrites_and_append_adds_rows(frame, enrich, database):
    for interaction_id in (1, 2):
        calls_df = frame(
            CALLS_SCHEMA, [make_call(interaction_id, "the parcel is good good")]
        )
        stored_df = store_enriched(calls_df, enrich, database)
        appended_df = append_enriched(calls_df, enrich, database)
    assert collect_by_key(stored_df, "interaction_id", "sentiment") == {2: 0.6667}
    timestamped_df = appended_df.filter("processing_timestamp <= current_timestamp()")
    assert collect_by_key(
        timestamped_df, "interaction_id", F.col("sentiment").cast("string")
    ) == {1: "0.67", 2: "0.67"}


def test_store_does_not_require_key_column(frame, enrich, database):
    calls_df = frame("transcript STRING", [("the parcel",)] * 2)
    stored_df = store_enriched(calls_df, enrich, database, copied=())
    assert (stored_df.columns, stored_df.count()) == (
        ["transcript", *RESULT_COLUMNS],
        2,
    )


def test_reclassify_uses_stored_translations(frame, word_lists, database):
    calls_df = frame(
        CALLS_SCHEMA, [make_call(1, "tariff tariff colis"), make_call(2, "colis perdu")]
    )
    store_enriched(calls_df, Enricher.from_dataset(word_lists), database)
    extended_taxonomy_df = frame(
        TAXONOMY_SCHEMA, [*WORD_LISTS["interaction_topics"], ("Plans", None)]
    )
    transitions_df = reclassify(
        TopicClassifier(extended_taxonomy_df, word_lists.table("label_terms")), database
    )
    assert set(bag(transitions_df)) == {
        ("Shipping", "N/A", "Plans", None, 1),
        ("Shipping", "Lost", "Shipping", "Lost", 1),
    }
    stored_df = database.read(PROCESSED_TABLE)
    assert collect_by_key(stored_df, "interaction_id", "primary_topic") == {
        1: "Plans",
        2: "Shipping",
    }
