-- uses: text_languages, ignored_words
WITH words AS (
    SELECT interaction_id, original_language,
        unnest(regexp_extract_all(lower(transcript), '\p{L}+')) AS word
    FROM call_transcripts JOIN text_languages USING (transcript)
    WHERE length(transcript) > 5 AND original_language <> 'en'
), gaps AS (
    SELECT original_language, word AS term, count(DISTINCT interaction_id) AS n_calls,
        count(*) AS n_occurrences
    FROM words
    ANTI JOIN ignored_words USING (word)
    ANTI JOIN (SELECT lower(term) AS word FROM glossary WHERE english IS NOT NULL) USING (word)
    GROUP BY ALL
)
SELECT original_language,
    row_number() OVER (PARTITION BY original_language ORDER BY n_calls DESC, term)::INT AS rank,
    term, n_calls, n_occurrences
FROM gaps
QUALIFY rank <= 50
