-- uses: changed_calls
SELECT primary_topic, count(*) AS n_calls,
    sign(sum(units)) * ((abs(sum(units)) + 50 * count(*)) // (100 * count(*))) / 100
        AS avg_sentiment_score
FROM changed_calls
GROUP BY primary_topic
