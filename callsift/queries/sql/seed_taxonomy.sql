WITH stored AS (
    SELECT * FROM interaction_topics
    WHERE coalesce(length(topic), 0) <= 255 AND coalesce(length(subtopic), 0) <= 255
), topics AS (
    SELECT topic, count(*) AS n_rows FROM stored GROUP BY topic
)
SELECT topics.topic, n_rows, count(DISTINCT subtopic) AS n_subtopics,
    coalesce(string_agg(DISTINCT subtopic, '|' ORDER BY subtopic), '') AS subtopics
FROM topics JOIN stored ON lower(topics.topic) = lower(stored.topic)
GROUP BY topics.topic, n_rows
