-- Every word of each translated text, with the word before it.
-- uses: text_translations
SELECT text_id, unnest(words) AS word, unnest(list_prepend('', words)[1:len(words)]) AS previous
FROM (
    SELECT text_id, regexp_extract_all(lower(translated_transcript), '\p{L}+') AS words
    FROM text_translations
)
