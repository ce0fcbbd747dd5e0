-- uses: processed_calls
WITH ratings AS (
    SELECT interaction_id, (arg_max(rating, review_id) - 3) / 2 AS rated
    FROM call_reviews
    WHERE rating BETWEEN 1 AND 5
    GROUP BY interaction_id
)
SELECT original_language, count(*) AS n_calls, avg(sentiment - rated) AS bias,
    sqrt(avg((sentiment - rated) ^ 2)) AS rms_error,
    avg((if(abs(units) < 2500, 0, sign(units)) = sign(rated))::INT) AS same_polarity_share
FROM processed_calls JOIN ratings USING (interaction_id)
GROUP BY original_language
