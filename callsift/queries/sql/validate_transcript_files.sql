-- uses: export_records
WITH counts AS (
    SELECT file_id, count(r.file_id) AS n_records,
        count(*) FILTER (reject_reason = 'field_count') AS n_field_count,
        count(*) FILTER (reject_reason = 'bad_date') AS n_bad_date,
        count(*) FILTER (reject_reason = 'too_long') AS n_too_long
    FROM export_files LEFT JOIN export_records AS r USING (file_id)
    WHERE NOT broken_quoting
    GROUP BY file_id
)
SELECT file_id, file_path, broken_quoting, n_records, n_field_count, n_bad_date, n_too_long,
    coalesce(n_field_count + n_bad_date + n_too_long = 0, false) AS loadable
FROM export_files LEFT JOIN counts USING (file_id)
