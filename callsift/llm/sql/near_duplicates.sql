WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 4, least(len(words), 1))),
        lambda i: array_to_string(words[i + 1 : i + 5], ' '))) AS shingle
    FROM words
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM words LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT common.doc_id, other
    FROM common JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT reachable.doc_id, other FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
