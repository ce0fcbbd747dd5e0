-- uses: processed_calls
SELECT
    sign(sum(units)) * ((abs(sum(units)) + 50 * count(*)) // (100 * count(*))) / 100
        AS avg_sentiment_score,
    primary_topic, secondary_topic
FROM processed_calls
GROUP BY primary_topic, secondary_topic
