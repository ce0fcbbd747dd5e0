-- Each call that is long enough, with its results and its cleaned grouping keys.
-- uses: text_results
SELECT *, nullif(trim(lower(product), ' '), '') AS product_key,
    nullif(trim(lower(country), ' '), '') AS country_key,
    date_trunc('week', date_created)::DATE AS week_start
FROM call_transcripts JOIN text_results USING (transcript)
