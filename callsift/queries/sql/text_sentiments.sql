-- Each text's sentiment in whole ten-thousandths.
-- uses: text_words, mood_words
WITH sums AS (
    SELECT text_id, count(*) AS n_matches, sum(abs(weight)) + 1 AS divisor,
        sum(CASE WHEN previous IN ('not', 'never') THEN -weight ELSE weight END) AS net
    FROM text_words JOIN mood_words USING (word)
    GROUP BY text_id
)
SELECT text_id, coalesce(n_matches, 0) AS n_matches,
    coalesce(sign(net) * ((20000 * abs(net) + divisor) // (2 * divisor)), 0)::BIGINT AS units
FROM text_translations LEFT JOIN sums USING (text_id)
