-- uses: own_word_topics
SELECT interaction_id, primary_topic, secondary_topic
FROM call_transcripts JOIN text_translations USING (transcript) JOIN own_word_topics USING (text_id)
