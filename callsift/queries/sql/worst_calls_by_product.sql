-- uses: processed_calls
SELECT product_key AS product,
    row_number() OVER (PARTITION BY product_key ORDER BY units, interaction_id)::INT AS rank,
    interaction_id, sentiment, primary_topic, secondary_topic, translated_transcript
FROM processed_calls
WHERE units <= -2500
QUALIFY rank <= 5
