-- Every distinct text that some job enriches, so that the rules below are stated only once.
-- uses: assemble_transcripts, export_records
SELECT row_number() OVER (ORDER BY transcript) AS text_id, transcript
FROM (
    SELECT transcript FROM call_transcripts
    UNION SELECT transcript FROM transcript_changes
    UNION SELECT transcript FROM assemble_transcripts
    UNION SELECT transcript FROM export_records
)
WHERE transcript IS NOT NULL
