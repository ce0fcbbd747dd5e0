-- The calls as the change feed leaves them, enriched from scratch.
-- uses: text_results
WITH versions AS (
    SELECT interaction_id, NULL::BIGINT AS last_change_seq, 'INSERT' AS change_action,
        date_created, country, product, transcript
    FROM call_transcripts
    UNION ALL
    SELECT interaction_id, change_seq, change_action, date_created, country, product, transcript
    FROM transcript_changes
    WHERE change_action IN ('INSERT', 'UPDATE', 'DELETE')
), newest AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY interaction_id ORDER BY last_change_seq DESC NULLS LAST) = 1
)
SELECT * FROM newest JOIN text_results USING (transcript) WHERE change_action <> 'DELETE'
