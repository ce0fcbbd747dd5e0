WITH due AS (
    SELECT date_created, length(transcript) > 5 AS is_kept,
        time_bucket(INTERVAL 8 HOURS, make_timestamp(epoch_us(landed_at))) + INTERVAL 8 HOURS AS utc
    FROM call_transcripts
)
SELECT to_timestamp(epoch(utc)) AS run_at, count(*) AS n_read, count(*) FILTER (is_kept) AS n_kept,
    count(*) FILTER (is_kept AND utc::DATE - date_created > 1) AS n_late,
    min(date_created) FILTER (is_kept) AS oldest_date
FROM due
GROUP BY utc
