SELECT interaction_id,
    CASE lower(trim(regexp_extract(transcript, '^([^:]*):', 1), ' '))
        WHEN 'agent' THEN 'en' WHEN 'berater' THEN 'de'
        WHEN 'conseiller' THEN 'fr' WHEN 'agente' THEN 'es' ELSE 'unknown'
    END AS original_language
FROM call_transcripts
