-- uses: run_proposals
SELECT row_number() OVER (ORDER BY count(*) DESC, topic)::INT AS rank, topic, count(*) AS n_runs
FROM run_proposals
GROUP BY topic
QUALIFY rank <= 8
