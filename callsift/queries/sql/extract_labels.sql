-- uses: last_replies
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document,
        json_extract_string(document, '$.label') AS label
    FROM last_replies
    WHERE task = 'classify'
), matched AS (
    SELECT *, (SELECT min(topic) FROM interaction_topics WHERE lower(topic) = lower(label)) AS topic
    FROM parsed
)
SELECT request_id,
    CASE WHEN attempt IS NULL THEN 'failed' WHEN document IS NULL THEN 'invalid'
        WHEN label IS NULL THEN 'missing' WHEN topic IS NULL THEN 'not_offered'
        ELSE 'ok' END AS status,
    label, topic
FROM matched
