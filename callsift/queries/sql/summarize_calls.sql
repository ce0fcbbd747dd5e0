-- uses: sentence_terms
WITH weighted AS (
    SELECT DISTINCT *, count(*) OVER (PARTITION BY interaction_id, word) AS weight
    FROM sentence_terms
), scored AS (
    SELECT interaction_id, sentence, place, sum(weight) AS score
    FROM weighted
    GROUP BY interaction_id, sentence, place
    QUALIFY place = min(place) OVER (PARTITION BY interaction_id, sentence)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY interaction_id ORDER BY score DESC, place) AS rank
    FROM scored
)
SELECT interaction_id, count(sentence) AS n_sentences,
    string_agg(sentence, chr(10) ORDER BY place) FILTER (rank <= 3) AS summary
FROM translate_transcripts LEFT JOIN ranked USING (interaction_id)
GROUP BY interaction_id
