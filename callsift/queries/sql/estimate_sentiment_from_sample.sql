-- uses: processed_calls, sample_transcripts
SELECT primary_topic, count(*) AS n_sampled, count(*) / 0.3 AS est_calls,
    avg(sentiment) AS est_sentiment, stddev_samp(sentiment) / sqrt(count(*)) AS std_error
FROM processed_calls SEMI JOIN sample_transcripts USING (interaction_id)
GROUP BY primary_topic
