-- uses: run_proposals
WITH RECURSIVE wordings AS (
    SELECT topic, count(*) AS n_runs, list_distinct(string_split(topic, ' ')) AS words
    FROM run_proposals
    GROUP BY topic
), words AS (
    SELECT topic, len(words) AS size, unnest(words) AS word FROM wordings
), links AS (
    SELECT a.topic AS one, b.topic AS other
    FROM words AS a JOIN words AS b USING (word)
    GROUP BY one, other, a.size, b.size
    HAVING 2 * count(*) >= a.size + b.size - count(*)
), reachable AS (
    SELECT topic, topic AS head, n_runs AS head_runs FROM wordings
    UNION
    SELECT other, head, head_runs FROM reachable JOIN links ON topic = one
), members AS (
    SELECT topic, first(head ORDER BY head_runs DESC, head) AS family FROM reachable GROUP BY topic
), families AS (
    SELECT family, count(DISTINCT topic) AS family_size, count(DISTINCT request_id) AS family_runs
    FROM members JOIN run_proposals USING (topic)
    GROUP BY family
)
SELECT topic, n_runs, family, family_size, family_runs
FROM wordings JOIN members USING (topic) JOIN families USING (family)
