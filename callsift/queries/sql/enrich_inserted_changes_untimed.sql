-- uses: incremental_results
SELECT DISTINCT change_seq, interaction_id, results.*
FROM transcript_changes JOIN incremental_results AS results ON transcript = source_transcript
WHERE change_action = 'INSERT'
