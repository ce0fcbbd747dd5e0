-- uses: split_speaker_turns, mood_words, ignored_words
WITH sentences AS (
    SELECT interaction_id, turn_no, generate_subscripts(pieces, 1) AS place,
        regexp_extract_all(lower(unnest(pieces)), '\p{L}+') AS words
    FROM (
        SELECT *, regexp_extract_all(utterance, '[^.!?\r\n]+') AS pieces
        FROM split_speaker_turns
        WHERE speaker IS DISTINCT FROM 'agent'
    )
), words AS (
    SELECT interaction_id, turn_no, place,
        unnest(words) AS word, unnest(list_prepend('', words)) AS previous
    FROM sentences
), opinions AS (
    SELECT interaction_id, sum(abs(weight)) AS strength,
        sum(if(previous IN ('not', 'never'), -weight, weight)) AS net,
        list(DISTINCT word) FILTER (weight IS NULL AND word NOT IN ('not', 'never')) AS others
    FROM words LEFT JOIN mood_words USING (word)
    GROUP BY interaction_id, turn_no, place
    HAVING count(weight) > 0
), mentions AS (
    SELECT interaction_id, unnest(others) AS word,
        sign(net) * ((20000 * abs(net) + strength + 1) // (2 * strength + 2)) AS units
    FROM opinions
)
SELECT word AS aspect, count(DISTINCT interaction_id) AS n_calls, count(*) AS n_opinions,
    count(*) FILTER (units >= 2500) AS n_positive, count(*) FILTER (units <= -2500) AS n_negative,
    sign(sum(units)) * ((abs(sum(units)) + 50 * count(*)) // (100 * count(*))) / 100
        AS avg_sentiment_score
FROM mentions ANTI JOIN ignored_words USING (word)
GROUP BY word
HAVING n_calls >= 2
