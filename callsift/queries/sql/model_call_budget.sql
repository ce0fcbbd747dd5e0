-- uses: processed_calls
WITH requests AS (
    SELECT interaction_id, original_language, unnest(
        repeat([length(translated_transcript)], 3)
        || if(original_language = 'en', [], [length(transcript)])) AS size
    FROM processed_calls
)
SELECT original_language, count(DISTINCT interaction_id) AS n_calls, count(*) AS n_requests,
    sum(size)::BIGINT AS chars_sent, max(size) AS longest_text
FROM requests
GROUP BY original_language
