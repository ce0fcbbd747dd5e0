-- uses: processed_calls
SELECT CASE WHEN units >= 2500 THEN 'Positive' WHEN units <= -2500 THEN 'Negative'
        ELSE 'Neutral' END AS sentiment_type,
    count(*) AS n_calls, count(*) / sum(count(*)) OVER () AS share
FROM processed_calls
GROUP BY sentiment_type
