-- uses: processed_calls
WITH sides AS (
    SELECT primary_topic, if(date_created < DATE '2025-01-01', units, NULL) AS earlier,
        if(date_created >= DATE '2025-01-01', units, NULL) AS later
    FROM processed_calls
    WHERE date_created BETWEEN DATE '2024-12-04' AND DATE '2025-01-28'
), sums AS (
    SELECT primary_topic, count(earlier) AS n_before, count(later) AS n_after,
        sum(earlier) AS sum_before, sum(later) AS sum_after,
        sum_after * n_before - sum_before * n_after AS gap, n_before * n_after AS n_both,
        sqrt(var_samp(earlier) / n_before + var_samp(later) / n_after) / 10000 AS std_error
    FROM sides
    GROUP BY primary_topic
)
SELECT primary_topic, n_before, n_after,
    sign(sum_before) * ((2 * abs(sum_before) + n_before) // (2 * n_before)) / 10000 AS avg_before,
    sign(sum_after) * ((2 * abs(sum_after) + n_after) // (2 * n_after)) / 10000 AS avg_after,
    sign(gap) * ((2 * abs(gap) + n_both) // (2 * n_both)) / 10000 AS shift, std_error
FROM sums
