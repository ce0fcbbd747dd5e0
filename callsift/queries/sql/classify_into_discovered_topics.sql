-- uses: discover_topics, processed_calls
WITH winners AS (
    SELECT text_id, topic
    FROM text_words
    JOIN (
        SELECT DISTINCT topic, unnest(string_split(topic, ' ')) AS word FROM discover_topics
    ) USING (word)
    GROUP BY text_id, topic
    QUALIFY row_number() OVER (PARTITION BY text_id ORDER BY count(*) DESC, topic) = 1
)
SELECT topic AS primary_topic, count(*) AS n_calls,
    sign(sum(units)) * ((abs(sum(units)) + 50 * count(*)) // (100 * count(*))) / 100
        AS avg_sentiment_score
FROM processed_calls LEFT JOIN winners USING (text_id)
GROUP BY topic
