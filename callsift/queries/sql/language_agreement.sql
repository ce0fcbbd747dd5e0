-- uses: text_languages
SELECT nullif(trim(lower(language), ' '), '') AS declared_language, original_language,
    count(*) AS n_calls, count(*) / sum(count(*)) OVER (PARTITION BY declared_language) AS share
FROM call_transcripts JOIN text_languages USING (transcript)
WHERE length(transcript) > 5
GROUP BY declared_language, original_language
