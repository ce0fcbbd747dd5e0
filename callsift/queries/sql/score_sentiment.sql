-- uses: processed_calls
SELECT interaction_id, sentiment, n_matches FROM processed_calls
