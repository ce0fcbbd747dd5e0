-- Each text's topic and subtopic, judged by the words of the labels themselves.
-- uses: text_words, ignored_words
WITH own_words AS (
    SELECT DISTINCT lower(label) AS label_key,
        unnest(regexp_extract_all(lower(label), '\p{L}+')) AS word
    FROM (SELECT unnest([topic, subtopic]) AS label FROM interaction_topics)
), own_scores AS (
    SELECT text_id, label_key, count(*) AS score
    FROM text_words JOIN own_words USING (word) ANTI JOIN ignored_words USING (word)
    GROUP BY ALL
), best_topics AS (
    SELECT text_id, topic, score
    FROM own_scores JOIN interaction_topics ON label_key = lower(topic) AND topic <> 'N/A'
    QUALIFY row_number() OVER (PARTITION BY text_id ORDER BY score DESC, topic) = 1
), topics AS (
    SELECT text_id, score AS topic_score,
        coalesce(topic, (SELECT max(topic) FROM interaction_topics WHERE topic = 'N/A'))
            AS primary_topic
    FROM text_translations LEFT JOIN best_topics USING (text_id)
), best_subtopics AS (
    SELECT topics.text_id, subtopic
    FROM topics
    JOIN interaction_topics ON lower(topic) = lower(primary_topic)
    LEFT JOIN own_scores AS matched
        ON matched.text_id = topics.text_id AND label_key = lower(nullif(subtopic, 'N/A'))
    WHERE score IS NOT NULL OR subtopic = 'N/A'
    QUALIFY row_number() OVER (
        PARTITION BY topics.text_id ORDER BY score DESC NULLS LAST, subtopic) = 1
)
SELECT text_id, primary_topic, topic_score, subtopic AS secondary_topic
FROM topics LEFT JOIN best_subtopics USING (text_id)
