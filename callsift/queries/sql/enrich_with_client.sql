-- uses: processed_calls
WITH translated AS (
    SELECT *, CASE WHEN original_language = 'en' OR length(transcript) % 50 <> 0
        THEN translated_transcript END AS answer
    FROM processed_calls
)
SELECT interaction_id, transcript, original_language, answer AS translated_transcript,
    CASE WHEN length(answer) % 50 <> 1 THEN sentiment END AS sentiment,
    CASE WHEN length(answer) % 50 <> 2 THEN primary_topic END AS primary_topic,
    CASE WHEN length(answer) % 50 <> 2 THEN secondary_topic END AS secondary_topic
FROM translated
