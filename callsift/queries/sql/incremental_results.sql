-- What the incremental jobs store about each text, apart from the time of processing.
-- uses: text_results
SELECT transcript AS source_transcript, original_language, translated_transcript,
    (sign(units) * ((abs(units) + 50) // 100) * 0.01)::DECIMAL(3, 2) AS sentiment,
    primary_topic, secondary_topic
FROM text_results
