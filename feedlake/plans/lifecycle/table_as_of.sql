-- The rows that were present after version 2.
SELECT seq, version, article_id, category, title, ts
FROM (
    SELECT *,
           CASE WHEN stored_at < TIMESTAMPTZ '2024-01-11 00:00:00+00' THEN 1
                WHEN stored_at < TIMESTAMPTZ '2024-01-21 00:00:00+00' THEN 2
                ELSE 3 END AS version
    FROM news_articles
)
WHERE version <= 2
