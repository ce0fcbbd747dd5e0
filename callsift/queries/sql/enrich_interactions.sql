-- uses: processed_calls
SELECT interaction_id, date_created, country, product, transcript, original_language,
    translated_transcript, sentiment, primary_topic, secondary_topic
FROM processed_calls
