-- uses: last_replies
WITH judged AS (
    SELECT request_id, trim(body, e' \t\r\n') AS number,
        CASE WHEN attempt IS NULL THEN 'failed'
            WHEN regexp_full_match(number, '-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?') IS NOT TRUE
                THEN 'invalid'
            WHEN abs(try_cast(number AS DECIMAL(38, 30))) <= 1 THEN 'ok'
            ELSE 'out_of_range' END AS status
    FROM last_replies
    WHERE task = 'sentiment'
)
SELECT request_id, status,
    CASE WHEN status = 'ok' THEN round(number::DECIMAL(38, 30), 2) END::DECIMAL(3, 2) AS sentiment
FROM judged
