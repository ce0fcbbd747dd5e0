-- uses: text_languages
SELECT interaction_id, unnest([0, 1]) AS message_no, unnest(['system', 'user']) AS role,
    unnest([
        'Translate the transcript into English, maintaining the structure of the conversation.',
        transcript]) AS content,
    '{}' AS options
FROM call_transcripts JOIN text_languages USING (transcript)
WHERE length(transcript) > 5 AND original_language <> 'en'
