-- Each request's last successful attempt; null if it has none.
SELECT task, request_id, max(attempt) FILTER (error_text IS NULL) AS attempt,
    first(body ORDER BY attempt DESC) FILTER (error_text IS NULL) AS body
FROM model_replies
GROUP BY task, request_id
