-- All that enrichment finds out about each text.
-- uses: text_sentiments, text_topics
SELECT *, units / 10000 AS sentiment
FROM text_translations JOIN text_sentiments USING (text_id) JOIN text_topics USING (text_id)
