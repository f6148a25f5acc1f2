-- The newest 100 articles of each category.
WITH articles AS (
    SELECT * FROM news_articles
    QUALIFY row_number() OVER (PARTITION BY article_id, category ORDER BY seq) = 1
)
SELECT category,
       CAST(row_number() OVER (PARTITION BY category ORDER BY ts DESC, article_id) AS INTEGER)
           AS rank,
       article_id, title, source, ts
FROM articles
QUALIFY rank <= 100
