-- uses: processed_calls
SELECT interaction_id, primary_topic, secondary_topic FROM processed_calls
