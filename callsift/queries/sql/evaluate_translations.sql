-- uses: translate_transcripts
WITH by_hand AS (
    SELECT interaction_id, arg_max(english_text, review_id) AS english_text
    FROM call_reviews
    WHERE english_text IS NOT NULL
    GROUP BY interaction_id
), worded AS (
    SELECT original_language,
        list_distinct(regexp_extract_all(lower(translated_transcript), '\p{L}+')) AS produced,
        list_distinct(regexp_extract_all(lower(english_text), '\p{L}+')) AS expected,
        len(list_intersect(produced, expected)) AS shared
    FROM translate_transcripts JOIN by_hand USING (interaction_id)
)
SELECT original_language, count(*) AS n_calls,
    sum(shared) / nullif(sum(len(produced)), 0) AS precision,
    sum(shared) / nullif(sum(len(expected)), 0) AS recall
FROM worded
GROUP BY original_language
