-- uses: processed_calls
SELECT original_language, count(*) AS n_calls,
    sign(sum(units)) * ((abs(sum(units)) + 50 * count(*)) // (100 * count(*))) / 100
        AS avg_sentiment_score
FROM processed_calls
GROUP BY original_language
