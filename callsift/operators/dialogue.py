"""Conversion between individual dialogue turns and speaker-tagged transcripts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.text import find_all, strip_whitespace
from callsift.operators.ranking import get_latest_records
from callsift.operators.sentiment import SentimentScorer, compute_sentiment_score

CUSTOMER, AGENT = "customer", "agent"
UNKNOWN_SPEAKER = "Unknown"
TURNS_PER_SECTION = 4096

# The lookbehind spans two characters so that it also matches letters encoded as surrogate pairs.
_SPEAKER_TAG_PATTERN = rf"(?i)(?=[ac])(?<!\p{{L}}{{1,2}})({CUSTOMER}|{AGENT}):"


def assemble_transcripts(turns: DataFrame) -> DataFrame:
    """Build one ``transcript`` per conversation, with a ``speaker: utterance`` line per turn.

    Turns are deduplicated by latest ``landed_at``, with ties broken by the greatest line. Turns
    with a null utterance produce no line. ``n_missing`` counts the missing turn numbers.

    Aggregation runs in two stages to handle skew: turns are first concatenated per section, so even
    a very large conversation is sorted by many tasks, and its final task only merges a few sections.
    """
    line = F.concat(
        F.coalesce("speaker", F.lit(UNKNOWN_SPEAKER)), F.lit(": "), "utterance"
    )
    lines = turns.select("conversation_id", "turn", "landed_at", line.alias("line"))
    parts = get_latest_records(
        lines, ["conversation_id", "turn"], "landed_at", "line"
    ).select(
        "conversation_id",
        F.col("line").alias("transcript"),
        F.col("line").isNotNull().cast("bigint").alias("n_turns"),
        F.lit(1).alias("n_numbers"),
        F.col("turn").cast("bigint").alias("first_turn"),
        F.col("turn").cast("bigint").alias("last_turn"),
        F.col("landed_at").alias("last_landed_at"),
    )
    sections = _concat_transcript_parts(
        parts, F.floor(F.col("first_turn") / TURNS_PER_SECTION)
    )
    n_missing = F.col("last_turn") - F.col("first_turn") + 1 - F.col("n_numbers")
    return _concat_transcript_parts(sections).select(
        "conversation_id",
        "transcript",
        "n_turns",
        n_missing.alias("n_missing"),
        "last_landed_at",
    )


def _concat_transcript_parts(parts: DataFrame, *extra_keys: Column) -> DataFrame:
    sorted_parts = F.sort_array(F.collect_list(F.struct("first_turn", "transcript")))[
        "transcript"
    ]
    return parts.groupBy("conversation_id", *extra_keys).agg(
        F.when(F.sum("n_turns") > 0, F.array_join(sorted_parts, "\n")).alias(
            "transcript"
        ),
        F.sum("n_turns").alias("n_turns"),
        F.sum("n_numbers").alias("n_numbers"),
        F.min("first_turn").alias("first_turn"),
        F.max("last_turn").alias("last_turn"),
        F.max("last_landed_at").alias("last_landed_at"),
    )


def parse_speaker_turns(text: str = "translated_transcript") -> Column:
    """Parse an English transcript into an array of ``(turn_no, speaker, utterance)``.

    Splits on every ``Customer:`` and ``Agent:`` tag, case-insensitively and anywhere in a line.
    Text before the first tag becomes turn 0, with a null speaker.
    """
    speakers = F.array_prepend(
        find_all(text, _SPEAKER_TAG_PATTERN, 1), F.lit(None).cast("string")
    )
    segments = F.arrays_zip(
        speakers.alias("tag"), F.split(text, _SPEAKER_TAG_PATTERN).alias("said")
    )
    turns = F.transform(
        segments,
        lambda segment, index: F.struct(
            index.alias("turn_no"),
            F.lower(segment["tag"]).alias("speaker"),
            strip_whitespace(segment["said"]).alias("utterance"),
        ),
    )
    return F.filter(
        turns, lambda turn: (turn["turn_no"] > 0) | (turn["utterance"] != "")
    )


def count_customer_questions(text: str = "translated_transcript") -> Column:
    """Count the customer turns that contain a question mark."""
    return F.array_size(
        F.filter(
            parse_speaker_turns(text),
            lambda turn: (turn["speaker"] == CUSTOMER)
            & turn["utterance"].contains("?"),
        )
    )


def score_speaker_sentiment(
    calls: DataFrame, scorer: SentimentScorer, key: str = "interaction_id"
) -> DataFrame:
    """Score overall sentiment per speaker, and separately the customer's first and last turns."""
    turns = scorer(
        calls.select(key, F.inline_outer(parse_speaker_turns())), "utterance"
    )
    net = F.col("evidence.net")
    strength = F.col("evidence.strength")

    def score_speaker(speaker: str) -> Column:
        is_speaker = F.col("speaker") == speaker
        return compute_sentiment_score(
            F.sum(F.when(is_speaker, net)), F.sum(F.when(is_speaker, strength))
        )

    customer_turn = F.when(F.col("speaker") == CUSTOMER, F.col("turn_no"))
    opening = compute_sentiment_score(
        F.min_by(net, customer_turn), F.min_by(strength, customer_turn)
    )
    closing = compute_sentiment_score(
        F.max_by(net, customer_turn), F.max_by(strength, customer_turn)
    )
    return turns.groupBy(key).agg(
        F.count(customer_turn).alias("n_customer_turns"),
        score_speaker(CUSTOMER).alias("customer_sentiment"),
        score_speaker(AGENT).alias("agent_sentiment"),
        opening.alias("opening_sentiment"),
        closing.alias("closing_sentiment"),
    )
