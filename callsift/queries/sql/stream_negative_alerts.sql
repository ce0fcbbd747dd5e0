-- uses: processed_calls
SELECT product_key AS product, date_created - days_back AS window_start, count(*) AS n_calls,
    count(*) FILTER (units <= -2500) AS n_negative
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS days_back FROM processed_calls)
WHERE product_key IS NOT NULL AND date_created IS NOT NULL
GROUP BY product_key, window_start
HAVING n_negative >= 3 AND 5 * n_negative >= 3 * n_calls
