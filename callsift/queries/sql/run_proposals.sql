-- The distinct topics of one to five words that each discovery run listed.
-- uses: last_replies
WITH lines AS (
    SELECT request_id, unnest(regexp_split_to_array(body, '[\r\n]')) AS line
    FROM last_replies
    WHERE task = 'discover'
), entries AS (
    SELECT request_id,
        regexp_extract_all(lower(regexp_extract(line, '^[0-9]+[.)](.*)', 1)), '[^ \t]+') AS words
    FROM lines
)
SELECT DISTINCT request_id, array_to_string(words, ' ') AS topic
FROM entries
WHERE len(words) BETWEEN 1 AND 5
