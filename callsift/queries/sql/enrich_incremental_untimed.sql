-- uses: incremental_results
SELECT interaction_id, results.*
FROM call_transcripts JOIN incremental_results AS results ON transcript = source_transcript
