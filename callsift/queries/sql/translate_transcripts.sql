-- uses: text_translations
SELECT interaction_id, original_language, translated_transcript
FROM call_transcripts JOIN text_translations USING (transcript)
