-- uses: processed_calls
SELECT date_created, primary_topic, count(*) AS n_calls,
    count(*) FILTER (units >= 2500) AS n_positive, count(*) FILTER (units <= -2500) AS n_negative,
    sign(sum(units)) * ((abs(sum(units)) + 50 * count(*)) // (100 * count(*))) / 100
        AS avg_sentiment_score
FROM processed_calls
GROUP BY date_created, primary_topic
