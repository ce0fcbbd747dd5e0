-- Every occurrence of a content word in a translated call, with its sentence.
-- uses: translate_transcripts, ignored_words
WITH sentences AS (
    SELECT interaction_id, trim(unnest(pieces), ' ') AS sentence,
        generate_subscripts(pieces, 1) AS place
    FROM (
        SELECT interaction_id, regexp_split_to_array(translated_transcript, '[.!?\r\n]') AS pieces
        FROM translate_transcripts
    )
)
SELECT *
FROM (SELECT *, unnest(regexp_extract_all(lower(sentence), '\p{L}+')) AS word FROM sentences)
ANTI JOIN ignored_words USING (word)
