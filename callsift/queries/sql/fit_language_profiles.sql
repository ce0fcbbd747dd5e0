WITH words AS (
    SELECT trim(lower(language), ' ') AS lang,
        unnest(regexp_extract_all(lower(transcript), '\p{L}+')) AS word
    FROM call_transcripts
    WHERE lang <> '' AND length(transcript) > 5
), features AS (
    SELECT lang, unnest(flatten([
        [substr(word, i, n) FOR i IN generate_series(1, length(word) - n + 1)] FOR n IN [1, 2, 3]
    ])) AS feature
    FROM words
)
SELECT lang, feature,
    301 - row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, feature)::INT AS weight,
    count(*) AS n_occurrences
FROM features
GROUP BY lang, feature
QUALIFY weight > 0
