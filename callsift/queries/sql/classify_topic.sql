-- uses: processed_calls
SELECT interaction_id, primary_topic, topic_score FROM processed_calls
