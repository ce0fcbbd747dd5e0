-- The term list with one weight per lower-cased label and word.
SELECT lower(label) AS label_key, lower(term) AS word, max(weight) AS weight
FROM label_terms
WHERE label IS NOT NULL AND term IS NOT NULL AND weight IS NOT NULL
GROUP BY ALL
