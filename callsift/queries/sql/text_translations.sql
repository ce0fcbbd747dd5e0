-- Each text that is long enough, in English.
-- uses: text_languages
WITH entries AS (
    SELECT lower(term) AS word, min(english) AS english FROM glossary GROUP BY ALL
), split AS (
    SELECT text_id, regexp_extract_all(transcript, '\p{L}+|\P{L}+') AS runs
    FROM text_languages
    WHERE original_language <> 'en'
), runs AS (
    SELECT text_id, unnest(runs) AS run, generate_subscripts(runs, 1) AS place FROM split
), rewritten AS (
    SELECT text_id, string_agg(
        CASE WHEN regexp_matches(run, '\p{L}') THEN coalesce(english, run) ELSE run END,
        '' ORDER BY place) AS english_text
    FROM runs LEFT JOIN entries ON lower(run) = word
    GROUP BY text_id
)
SELECT text_id, transcript, original_language,
    coalesce(english_text, transcript) AS translated_transcript
FROM text_languages LEFT JOIN rewritten USING (text_id)
WHERE length(transcript) > 5
