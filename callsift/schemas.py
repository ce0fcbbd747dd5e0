"""Explicit schemas for the input tables and the tables that the jobs create."""

CALL_FIELDS = (
    "date_created DATE, language STRING, country STRING, product STRING, category STRING, "
    "damage_type STRING, transcript STRING"
)

# Manually maintained reference tables whose size does not grow with call volume.
WORD_LISTS = {
    "interaction_topics": "topic STRING, subtopic STRING",
    "label_terms": "label STRING, term STRING, weight INT",
    "glossary": "term STRING, english STRING",
    "sentiment_lexicon": "term STRING, weight INT",
    "language_profiles": "lang STRING, feature STRING, weight INT",
    "stop_words": "term STRING",
}

INPUT_TABLES = {
    "call_transcripts": f"interaction_id BIGINT, {CALL_FIELDS}, landed_at TIMESTAMP",
    "transcript_files": "file_id BIGINT, file_path STRING, landed_at TIMESTAMP, content STRING",
    "transcript_changes": (
        "change_seq BIGINT, interaction_id BIGINT, change_action STRING, changed_at TIMESTAMP, "
        f"{CALL_FIELDS}"
    ),
    "call_turns": (
        "conversation_id BIGINT, turn INT, speaker STRING, utterance STRING, landed_at TIMESTAMP"
    ),
    "model_replies": (
        "request_id BIGINT, attempt INT, task STRING, received_at TIMESTAMP, body STRING, "
        "error_text STRING"
    ),
    "call_reviews": (
        "review_id BIGINT, interaction_id BIGINT, reviewed_at TIMESTAMP, topic STRING, "
        "subtopic STRING, rating INT, english_text STRING"
    ),
    "documents": "doc_id BIGINT, text STRING, lang STRING",
    **WORD_LISTS,
}

# The short text fields of an export, in file order, with their maximum length in code points.
FIELD_WIDTHS = {
    "language": 60,
    "country": 60,
    "product": 60,
    "category": 60,
    "damage_type": 90,
}
EXPORT_FIELDS = ("date_created", *FIELD_WIDTHS, "transcript")
LABEL_WIDTH = 255

# Composite key of a loaded call: its file and its 1-based record number, excluding the header.
RECORD_KEY = ("file_id", "record_no")

TRANSCRIPT_SCHEMA = ", ".join(
    [
        "file_id BIGINT",
        "record_no BIGINT",
        "date_created DATE",
        *(f"{name} VARCHAR({width})" for name, width in FIELD_WIDTHS.items()),
        "transcript STRING",
    ]
)
QUARANTINE_SCHEMA = "file_id BIGINT, file_path STRING, record_no BIGINT, reject_reason STRING, content STRING"
LOAD_HISTORY_SCHEMA = (
    "file_id BIGINT, file_path STRING, status STRING, reject_reason STRING"
)
TAXONOMY_SCHEMA = f"topic VARCHAR({LABEL_WIDTH}), subtopic VARCHAR({LABEL_WIDTH})"

# Result columns that the incremental jobs write for each call, after the pass-through columns.
INCREMENTAL_RESULTS_SCHEMA = (
    "source_transcript STRING, original_language STRING, translated_transcript STRING, "
    "sentiment DECIMAL(3,2), primary_topic STRING, secondary_topic STRING, "
    "processing_timestamp TIMESTAMP DEFAULT current_timestamp()"
)
