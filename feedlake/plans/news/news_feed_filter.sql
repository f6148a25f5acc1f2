-- The rows that were English, in a followed category and fresh when polled.
SELECT seq, article_id, category, title, ts, stored_at
FROM news_articles
WHERE lang = 'en' AND category IN ('technology', 'science', 'business', 'health', 'general')
  AND ts >= stored_at - INTERVAL 15 MINUTE
