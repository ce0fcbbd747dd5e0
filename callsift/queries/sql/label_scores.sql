-- Each text's score for every label that it matches.
-- uses: text_words, cue_words
SELECT text_id, label_key, sum(weight)::BIGINT AS score
FROM text_words JOIN cue_words USING (word)
GROUP BY ALL
