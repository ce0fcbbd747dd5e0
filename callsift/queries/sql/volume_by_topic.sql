-- uses: processed_calls
WITH days AS (
    SELECT primary_topic, date_created, count(*) AS n FROM processed_calls GROUP BY ALL
)
SELECT primary_topic, sum(n)::BIGINT AS n_calls, sum(n) / (SELECT sum(n) FROM days) AS share,
    first(date_created ORDER BY n DESC, date_created) FILTER (date_created NOTNULL) AS peak_date,
    max(n) FILTER (date_created NOTNULL) AS peak_calls
FROM days
GROUP BY primary_topic
