-- uses: processed_calls
SELECT original_language,
    row_number() OVER (
        PARTITION BY original_language ORDER BY count(*) DESC, primary_topic)::INT AS rank,
    primary_topic, count(*) AS n_calls
FROM processed_calls
WHERE primary_topic IS NOT NULL
GROUP BY original_language, primary_topic
QUALIFY rank <= 3
