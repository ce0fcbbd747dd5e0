-- uses: processed_calls
WITH offers AS (
    SELECT interaction_id, 'topic' AS stage, translated_transcript,
        (SELECT list_sort(list_distinct(list(topic))) FROM interaction_topics) AS offered
    FROM processed_calls
    UNION ALL
    SELECT interaction_id, 'subtopic', translated_transcript,
        (SELECT list_sort(list_distinct(list(subtopic))) FROM interaction_topics
            WHERE lower(topic) = lower(primary_topic))
    FROM processed_calls
)
SELECT interaction_id, stage, translated_transcript AS input_text,
    coalesce(len(offered), 0)::INT AS n_labels,
    coalesce(array_to_string(offered, '|'), '') AS labels,
    'Return a classification of the topic of the customer interaction identified in the transcript'
        AS task_description
FROM offers
