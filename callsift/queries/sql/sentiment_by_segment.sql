-- uses: processed_calls
SELECT segment, if(segment = 'product', NULL, country_key) AS country,
    if(segment = 'country', NULL, product_key) AS product,
    count(*) AS n_calls, count(*) FILTER (units <= -2500) AS n_negative,
    sign(sum(units)) * ((abs(sum(units)) + 50 * count(*)) // (100 * count(*))) / 100
        AS avg_sentiment_score
FROM (SELECT *, unnest(['country', 'product', 'both']) AS segment FROM processed_calls)
GROUP BY 1, 2, 3
