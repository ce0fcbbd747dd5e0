-- uses: apply_changes
SELECT * EXCLUDE (transcript, translated_transcript) FROM apply_changes
