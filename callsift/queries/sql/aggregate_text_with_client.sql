-- uses: processed_calls
WITH words AS (
    SELECT product, count(*) AS n_calls, list_distinct(flatten(list(
        regexp_extract_all(lower(translated_transcript), '\p{L}+')))) AS words
    FROM processed_calls
    GROUP BY product
)
SELECT product, n_calls, coalesce(array_to_string([
        entry.word FOR entry IN
        list_sort([{'size': -length(word), 'word': word} FOR word IN words IF length(word) <= 40])
    ][1:8], ' '), '') AS answer
FROM words
