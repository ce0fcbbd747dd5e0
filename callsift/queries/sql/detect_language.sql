-- uses: text_languages
SELECT interaction_id, coalesce(original_language, 'unknown') AS original_language
FROM call_transcripts LEFT JOIN text_languages USING (transcript)
