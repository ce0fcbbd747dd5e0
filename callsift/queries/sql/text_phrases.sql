-- The distinct runs of one to five content words in each translated text.
-- uses: text_translations, ignored_words
WITH words AS (
    SELECT text_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (
        SELECT text_id, regexp_extract_all(lower(translated_transcript), '\p{L}+') AS words
        FROM text_translations
    )
), content AS (
    SELECT *, place - row_number() OVER (PARTITION BY text_id ORDER BY place) AS stretch
    FROM words ANTI JOIN ignored_words USING (word)
), ahead AS (
    SELECT text_id, list(word) OVER (
        PARTITION BY text_id, stretch ORDER BY place
        ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS next_words
    FROM content
)
SELECT DISTINCT text_id, array_to_string(next_words[1:width], ' ') AS topic, width
FROM (SELECT *, unnest(generate_series(1, len(next_words))) AS width FROM ahead)
