-- The distinct stop words.
SELECT DISTINCT lower(term) AS word FROM stop_words WHERE term IS NOT NULL
