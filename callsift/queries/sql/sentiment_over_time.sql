-- uses: processed_calls
SELECT grain, date_trunc(grain, date_created)::DATE AS period_start, count(*) AS n_calls,
    sign(sum(units)) * ((abs(sum(units)) + 50 * count(*)) // (100 * count(*))) / 100
        AS avg_sentiment_score
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM processed_calls)
GROUP BY 1, 2
