-- uses: processed_calls
WITH days AS (
    SELECT product_key, date_created AS day, count(*) AS n_calls FROM processed_calls GROUP BY ALL
)
SELECT product_key AS product, day AS date_created, n_calls, count(*) AS n_calls_28d,
    sign(sum(units)) * ((abs(sum(units)) + 50 * count(*)) // (100 * count(*))) / 100
        AS avg_sentiment_28d
FROM days JOIN processed_calls AS calls USING (product_key)
WHERE day - calls.date_created BETWEEN 0 AND 27
GROUP BY product_key, day, n_calls
