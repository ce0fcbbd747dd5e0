SELECT interaction_id, date_created, transcript
FROM call_transcripts
WHERE length(transcript) > 5 AND ('0x' || md5('42:' || interaction_id)[1:8])::BIGINT % 100 < 30
