-- uses: processed_calls
WITH weeks AS (
    SELECT primary_topic, week_start, count(*) AS n_calls
    FROM processed_calls
    WHERE week_start IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT coalesce(sum(n_calls), 0) / 4 FROM weeks AS earlier
        WHERE earlier.primary_topic IS NOT DISTINCT FROM weeks.primary_topic
            AND weeks.week_start - earlier.week_start BETWEEN 7 AND 28) AS baseline
    FROM weeks
)
SELECT *, n_calls >= 5 AND n_calls >= 2 * baseline
    AND week_start - (SELECT min(week_start) FROM weeks) >= 28 AS emerging
FROM compared
