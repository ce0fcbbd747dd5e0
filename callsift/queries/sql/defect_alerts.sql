WITH reports AS (
    SELECT nullif(trim(lower(COLUMNS(['product', 'country', 'damage_type'])), ' '), ''),
        date_trunc('week', date_created)::DATE AS week_start
    FROM call_transcripts
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product, week_start, damage_type) AS n_alike
    FROM reports
    WHERE product IS NOT NULL AND damage_type IS NOT NULL AND week_start IS NOT NULL
)
SELECT product, week_start, count(*) AS n_reports, count(DISTINCT country) AS n_countries,
    coalesce(sum(count(*)) OVER (
        PARTITION BY product ORDER BY week_start
        RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING), 0)::BIGINT
        AS n_prior,
    first(damage_type ORDER BY n_alike DESC, damage_type) AS top_damage_type
FROM counted
GROUP BY product, week_start
QUALIFY n_reports >= 3 AND n_countries >= 2 AND 2 * n_reports >= n_prior
