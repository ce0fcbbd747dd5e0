"""Tests for transcript assembly, turn parsing and speaker sentiment, using synthetic chat turns."""

import datetime as dt

from callsift.operators import dialogue
from callsift.schemas import INPUT_TABLES
from tests.samples import NOON
from tests.support import collect_by_key

LATER = NOON + dt.timedelta(days=2)


def test_deduplicates_turns_keeping_latest_version(frame):
    turns = [
        (1, 10, None, "", NOON),
        (1, 2, "Agent", "zebra", NOON),
        (1, 2, "Agent", "two\nlines", LATER),
        (1, 2, "Agent", "two\nlines", LATER),
        (1, 3, "bot", "a", NOON),
        (1, 3, "bot", "b", NOON),
        (1, 3, "bot", None, NOON),
        (2, 1, "Agent", "withdrawn", NOON),
        (2, 1, "Agent", None, LATER),
    ]
    transcripts_df = dialogue.assemble_transcripts(
        frame(INPUT_TABLES["call_turns"], turns)
    )
    assert collect_by_key(
        transcripts_df, "conversation_id", "transcript", "n_turns", "n_missing"
    ) == {
        1: ("Agent: two\nlines\nbot: b\nUnknown: ", 3, 6),
        2: (None, 0, 0),
    }


def test_preserves_all_turns_in_order_across_sections(spark):
    n_turns = 5 * dialogue.TURNS_PER_SECTION
    turns_df = (
        spark.range(n_turns)
        .repartition(5)
        .selectExpr(
            "1L AS conversation_id",
            "int(id) AS turn",
            "'A' AS speaker",
            "string(id) AS utterance",
            "timestamp_seconds(0) AS landed_at",
        )
    )
    expected = "\n".join(f"A: {turn}" for turn in range(n_turns))
    assert dialogue.assemble_transcripts(turns_df).first().transcript == expected


def test_speaker_tags_require_whole_word_followed_by_colon(frame):
    expected = {
        "hi AGENT:\ta myagent: b\r\nagent:2Customer: c": [
            (0, None, "hi"),
            (1, "agent", "a myagent: b"),
            (2, "agent", "2"),
            (3, "customer", "c"),
        ],
        " \nCustomer:Agent:": [(1, "customer", ""), (2, "agent", "")],
        "agent : 𝐀agent: éagent:": [(0, None, "agent : 𝐀agent: éagent:")],
        " \t ": [],
    }
    df = frame("text STRING", [(text,) for text in expected])
    assert collect_by_key(df, "text", dialogue.parse_speaker_turns("text")) == expected


def test_scores_sentiment_per_speaker_with_negation_scoped_to_turn(frame, enrich):
    calls = [
        (1, "terrible Customer: bad, is it not Agent: good Customer: excellent"),
        (2, "Agent: hello"),
        (3, "      "),
    ]
    calls_df = frame("interaction_id BIGINT, translated_transcript STRING", calls)
    scored_df = dialogue.score_speaker_sentiment(calls_df, enrich.scorer)
    assert collect_by_key(scored_df, *scored_df.columns) == {
        1: (2, 0.4, 0.5, -0.5, 0.75),
        2: (0, None, 0.0, None, None),
        3: (0, None, None, None, None),
    }
