-- uses: processed_calls
WITH pairs AS (
    SELECT primary_topic, secondary_topic, count(*) AS n_calls,
        sum(count(*)) OVER () AS n_all, sum(sum(units)) OVER () AS units_all,
        n_all - n_calls AS n_others, units_all - sum(units) AS units_others
    FROM processed_calls
    GROUP BY primary_topic, secondary_topic
), impacts AS (
    SELECT *, units_all * n_others - units_others * n_all AS gap,
        nullif(n_all * n_others, 0) AS divisor,
        sign(gap) * ((200 * abs(gap) + divisor) // (2 * divisor)) / 1000000 AS impact
    FROM pairs
)
SELECT primary_topic, secondary_topic, n_calls, impact,
    row_number() OVER (
        ORDER BY impact, primary_topic NULLS FIRST, secondary_topic NULLS FIRST)::INT AS rank
FROM impacts
