-- uses: processed_calls
SELECT topic, subtopic, n_rows,
    (SELECT count(DISTINCT topic) FROM interaction_topics
        WHERE lower(topic) = lower(entry.topic)) AS n_spellings,
    EXISTS (FROM interaction_topics
        WHERE lower(topic) = lower(entry.topic) AND subtopic = 'N/A') AS has_fallback,
    (SELECT count(*) FROM cue_words
        WHERE label_key = lower(topic) AND topic <> 'N/A') AS n_topic_terms,
    (SELECT count(*) FROM cue_words
        WHERE label_key = lower(subtopic) AND subtopic <> 'N/A') AS n_subtopic_terms,
    (SELECT count(*) FROM processed_calls
        WHERE lower(primary_topic) = lower(topic)
            AND secondary_topic IS NOT DISTINCT FROM subtopic) AS n_calls
FROM (SELECT topic, subtopic, count(*) AS n_rows FROM interaction_topics GROUP BY ALL) AS entry
