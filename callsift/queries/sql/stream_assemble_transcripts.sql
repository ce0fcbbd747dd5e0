WITH lines AS (
    SELECT *, coalesce(speaker, 'Unknown') || ': ' || utterance AS line
    FROM call_turns
    QUALIFY row_number() OVER (
        PARTITION BY conversation_id, turn ORDER BY landed_at DESC, line DESC NULLS LAST) = 1
)
SELECT conversation_id, string_agg(line, chr(10) ORDER BY turn) AS transcript,
    count(line) AS n_turns, max(turn)::BIGINT - min(turn) + 1 - count(*) AS n_missing,
    max(landed_at) AS last_landed_at
FROM lines
GROUP BY conversation_id
