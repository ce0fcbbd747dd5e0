-- uses: text_results
SELECT conversation_id, n_turns, original_language, translated_transcript, sentiment,
    primary_topic, secondary_topic
FROM assemble_transcripts JOIN text_results USING (transcript)
