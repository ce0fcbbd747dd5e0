-- The sentiment lexicon with one weight per word.
SELECT lower(term) AS word, max(weight)::BIGINT AS weight
FROM sentiment_lexicon
WHERE term IS NOT NULL AND weight IS NOT NULL
GROUP BY ALL
