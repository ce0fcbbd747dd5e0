-- uses: translate_transcripts
WITH runs AS (
    SELECT interaction_id, unnest(runs) AS run, generate_subscripts(runs, 1) AS place
    FROM (
        SELECT interaction_id, regexp_extract_all(translated_transcript, '\p{L}+:?|\P{L}+') AS runs
        FROM translate_transcripts
    )
), numbered AS (
    SELECT *, lower(run) IN ('customer:', 'agent:') AS is_tag,
        sum(is_tag::INT) OVER (PARTITION BY interaction_id ORDER BY place)::INT AS turn_no
    FROM runs
)
SELECT interaction_id, turn_no, max(rtrim(lower(run), ':')) FILTER (is_tag) AS speaker,
    trim(string_agg(if(is_tag, '', run), '' ORDER BY place), e' \t\r\n') AS utterance
FROM numbered
GROUP BY interaction_id, turn_no
HAVING turn_no > 0 OR utterance <> ''
