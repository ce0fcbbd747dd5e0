-- uses: text_phrases, processed_calls
WITH RECURSIVE texts AS (
    SELECT text_id, count(*) AS copies, min(date_created) AS earliest
    FROM processed_calls
    WHERE coalesce(primary_topic, 'N/A') = 'N/A'
    GROUP BY text_id
), candidates AS (
    SELECT topic, string_split(topic, ' ') AS words, count(*) AS n_texts,
        sum(copies)::BIGINT AS n_calls, min(earliest) AS first_date
    FROM text_phrases JOIN texts USING (text_id)
    GROUP BY topic
    HAVING n_texts >= 2 AND 2 * n_texts <= (SELECT count(*) FROM texts)
), chosen AS (
    SELECT 0 AS rank, NULL::VARCHAR AS topic, []::VARCHAR[] AS used
    UNION ALL
    SELECT rank + 1, candidates.topic, used || words
    FROM chosen JOIN candidates ON rank < 8 AND NOT list_has_any(used, words)
    QUALIFY row_number() OVER (ORDER BY n_texts * len(words) DESC, candidates.topic) = 1
)
SELECT rank, topic, n_texts, n_calls, first_date FROM chosen JOIN candidates USING (topic)
