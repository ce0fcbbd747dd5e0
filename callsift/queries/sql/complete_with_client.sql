SELECT interaction_id,
    CASE WHEN length(transcript) % 50 <> 0 THEN
        translate(transcript, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    END AS completion,
    CASE WHEN transcript IS NULL THEN 0 WHEN length(transcript) % 50 = 0 THEN 3
        WHEN length(transcript) % 50 = 1 THEN 2 ELSE 1 END AS attempts,
    CASE WHEN length(transcript) % 50 = 0 THEN 'Error processing transcripts: refused' END AS error
FROM call_transcripts
