-- uses: processed_calls, split_speaker_turns
WITH asked AS (
    SELECT interaction_id, count(*) AS questions
    FROM split_speaker_turns
    WHERE speaker = 'customer' AND contains(utterance, '?')
    GROUP BY interaction_id
)
SELECT primary_topic, secondary_topic, count(*) AS n_calls,
    coalesce(sum(questions), 0)::BIGINT AS n_questions, count(questions) AS n_confused,
    count(questions) / count(*) AS confused_share
FROM processed_calls LEFT JOIN asked USING (interaction_id)
GROUP BY primary_topic, secondary_topic
