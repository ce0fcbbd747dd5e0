-- uses: last_replies
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document,
        json_extract_string(document, '$.choices[0].messages') AS completion
    FROM last_replies
    WHERE task = 'translate'
)
SELECT request_id, attempt,
    CASE WHEN attempt IS NULL THEN 'failed' WHEN document IS NULL THEN 'invalid'
        WHEN completion IS NULL THEN 'missing' ELSE 'ok' END AS status,
    completion
FROM parsed
