-- Each record of the soundly quoted exports, with its fields and its first fault.
-- uses: export_files
WITH records AS (
    SELECT file_id, unnest(records) AS record FROM export_files WHERE NOT broken_quoting
), parsed AS (
    SELECT file_id, list_transform(
        regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
            ELSE nullif(field, '') END) AS f
    FROM records
)
SELECT file_id,
    CASE
        WHEN len(f) <> 7 THEN 'field_count'
        WHEN f[1] IS NOT NULL AND (NOT regexp_full_match(f[1], '\d{4}-\d\d-\d\d')
            OR f[1] LIKE '0000%' OR try_cast(f[1] AS DATE) IS NULL) THEN 'bad_date'
        WHEN greatest(length(f[2]), length(f[3]), length(f[4]), length(f[5])) > 60
            OR length(f[6]) > 90 THEN 'too_long'
    END AS reject_reason,
    try_cast(f[1] AS DATE) AS date_created, f[2] AS language, f[3] AS country, f[4] AS product,
    f[5] AS category, f[6] AS damage_type, f[7] AS transcript
FROM parsed
