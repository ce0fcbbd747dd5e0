-- uses: sentence_terms, classify_topic
WITH weighted AS (
    SELECT DISTINCT primary_topic, sentence, word,
        count(DISTINCT interaction_id) OVER (PARTITION BY primary_topic, word) AS weight
    FROM sentence_terms JOIN classify_topic USING (interaction_id)
)
SELECT primary_topic,
    row_number() OVER (PARTITION BY primary_topic ORDER BY sum(weight) DESC, sentence)::INT AS rank,
    sentence, sum(weight)::BIGINT AS score
FROM weighted
GROUP BY primary_topic, sentence
QUALIFY rank <= 3
