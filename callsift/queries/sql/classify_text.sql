-- uses: processed_calls, hand_labels
WITH given AS (
    SELECT interaction_id, text_id, label AS given_topic
    FROM processed_calls JOIN hand_labels USING (interaction_id)
), best AS (
    SELECT interaction_id, subtopic, score
    FROM given
    JOIN interaction_topics ON lower(topic) = lower(given_topic)
    LEFT JOIN label_scores AS matched
        ON matched.text_id = given.text_id AND label_key = lower(nullif(subtopic, 'N/A'))
    WHERE score IS NOT NULL OR subtopic = 'N/A'
    QUALIFY row_number() OVER (
        PARTITION BY interaction_id ORDER BY score DESC NULLS LAST, subtopic) = 1
)
SELECT interaction_id, given_topic AS primary_topic, subtopic AS label, score
FROM given LEFT JOIN best USING (interaction_id)
