-- uses: stream_assemble_transcripts
SELECT * EXCLUDE (n_missing) FROM stream_assemble_transcripts
