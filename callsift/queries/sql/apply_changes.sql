-- uses: changed_calls
SELECT interaction_id, last_change_seq, date_created, country, product, transcript,
    original_language, translated_transcript, sentiment, primary_topic, secondary_topic
FROM changed_calls
