-- The newest topic given by hand to each call.
SELECT interaction_id, arg_max(topic, review_id) AS label
FROM call_reviews
WHERE topic IS NOT NULL
GROUP BY interaction_id
