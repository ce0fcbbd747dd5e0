-- uses: processed_calls
SELECT level, week_start, primary_topic,
    if(level = 'topic', NULL, secondary_topic) AS secondary_topic, count(*) AS n_calls,
    sign(sum(units)) * ((abs(sum(units)) + 50 * count(*)) // (100 * count(*))) / 100
        AS avg_sentiment_score
FROM (SELECT *, unnest(['topic', 'subtopic']) AS level FROM processed_calls)
GROUP BY 1, 2, 3, 4
