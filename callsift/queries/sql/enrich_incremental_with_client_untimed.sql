-- uses: enrich_with_client
SELECT interaction_id, transcript AS source_transcript, original_language, translated_transcript,
    round(sentiment::DECIMAL(5, 4), 2)::DECIMAL(3, 2) AS sentiment, primary_topic, secondary_topic
FROM enrich_with_client
WHERE translated_transcript IS NOT NULL
