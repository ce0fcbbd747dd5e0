-- The best-scoring language profile of each text.
-- uses: all_texts
WITH profiles AS (
    SELECT lang, lower(feature) AS word, max(weight) AS weight
    FROM language_profiles
    WHERE lang IS NOT NULL AND feature IS NOT NULL AND weight IS NOT NULL
    GROUP BY ALL
), words AS (
    SELECT text_id, unnest(regexp_extract_all(lower(transcript), '\p{L}+')) AS word FROM all_texts
), winners AS (
    SELECT text_id, lang
    FROM words JOIN profiles USING (word)
    GROUP BY text_id, lang
    QUALIFY row_number() OVER (PARTITION BY text_id ORDER BY sum(weight) DESC, lang) = 1
)
SELECT text_id, transcript, coalesce(lang, 'unknown') AS original_language
FROM all_texts LEFT JOIN winners USING (text_id)
