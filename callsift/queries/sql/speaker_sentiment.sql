-- uses: split_speaker_turns, mood_words
WITH words AS (
    SELECT interaction_id, turn_no, speaker,
        unnest(words) AS word, unnest(list_prepend('', words)) AS previous
    FROM (
        SELECT *, regexp_extract_all(lower(utterance), '\p{L}+') AS words FROM split_speaker_turns
    )
), turns AS (
    SELECT interaction_id, turn_no, speaker, coalesce(sum(abs(weight)), 0) AS strength,
        coalesce(sum(if(previous IN ('not', 'never'), -weight, weight)), 0) AS net
    FROM words LEFT JOIN mood_words USING (word)
    GROUP BY ALL
), scores AS (
    SELECT interaction_id, speaker, turn_no,
        sign(sum(net)) * ((20000 * abs(sum(net)) + sum(strength) + 1) // (2 * sum(strength) + 2))
            / 10000 AS score
    FROM turns
    GROUP BY interaction_id, speaker, ROLLUP (turn_no)
)
SELECT interaction_id,
    count(turn_no) FILTER (speaker = 'customer') AS n_customer_turns,
    max(score) FILTER (speaker = 'customer' AND turn_no IS NULL) AS customer_sentiment,
    max(score) FILTER (speaker = 'agent' AND turn_no IS NULL) AS agent_sentiment,
    arg_min(score, turn_no) FILTER (speaker = 'customer') AS opening_sentiment,
    arg_max(score, turn_no) FILTER (speaker = 'customer') AS closing_sentiment
FROM translate_transcripts LEFT JOIN scores USING (interaction_id)
GROUP BY interaction_id
