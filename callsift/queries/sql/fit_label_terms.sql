-- uses: translate_transcripts, hand_labels, ignored_words
WITH mentions AS (
    SELECT DISTINCT interaction_id, label,
        unnest(regexp_extract_all(lower(translated_transcript), '\p{L}+')) AS word
    FROM translate_transcripts JOIN hand_labels USING (interaction_id)
), counts AS (
    SELECT label, word, count(*) AS n_calls, sum(count(*)) OVER (PARTITION BY word) AS n_all
    FROM mentions ANTI JOIN ignored_words USING (word)
    GROUP BY label, word
)
SELECT label, word AS term, (10 * n_calls // n_all)::INT AS weight, n_calls,
    n_calls / n_all AS purity
FROM counts
WHERE n_calls >= 3 AND 2 * n_calls > n_all
