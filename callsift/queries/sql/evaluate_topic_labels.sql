-- uses: processed_calls, hand_labels
WITH judged AS (
    SELECT lower(label) AS reviewed, lower(primary_topic) AS predicted
    FROM processed_calls JOIN hand_labels USING (interaction_id)
), counts AS (
    SELECT topic,
        (SELECT count(*) FROM judged WHERE reviewed = topic) AS n_reviewed,
        (SELECT count(*) FROM judged WHERE predicted = topic) AS n_predicted,
        (SELECT count(*) FROM judged WHERE reviewed = topic AND predicted = topic) AS n_agreed
    FROM (SELECT reviewed AS topic FROM judged UNION SELECT predicted FROM judged)
    WHERE topic IS NOT NULL
)
SELECT *, n_agreed / nullif(n_predicted, 0) AS precision, n_agreed / nullif(n_reviewed, 0) AS recall
FROM counts
