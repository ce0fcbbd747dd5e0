WITH labelled AS (
    SELECT doc_id, trim(lower(lang), ' ') AS label, doc_id % 5 = 0 AS held_out, text
    FROM documents
    WHERE label <> '' AND length(text) > 5
), words AS (
    SELECT doc_id, label, held_out, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS word
    FROM labelled
), features AS (
    SELECT doc_id, label, held_out, unnest(flatten([
        [substr(word, i, n) FOR i IN generate_series(1, length(word) - n + 1)] FOR n IN [1, 2, 3]
    ])) AS feature
    FROM words
), profiles AS (
    SELECT label AS guess, feature,
        301 - row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, feature) AS weight
    FROM features
    WHERE NOT held_out
    GROUP BY label, feature
    QUALIFY weight > 0
), winners AS (
    SELECT doc_id, guess
    FROM features JOIN profiles USING (feature)
    WHERE held_out
    GROUP BY doc_id, guess
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY sum(weight) DESC, guess) = 1
)
SELECT label AS lang, coalesce(guess, 'unknown') AS detected_language, count(*) AS n_docs
FROM labelled LEFT JOIN winners USING (doc_id)
WHERE held_out
GROUP BY ALL
