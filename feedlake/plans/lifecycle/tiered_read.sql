-- A time range, each record once, from the tier that serves its time.
SELECT article_id, category,
       CASE WHEN ts >= TIMESTAMPTZ '2024-01-21 00:00:00+00' THEN 'hot' ELSE 'cold' END AS served_by,
       seq, title, source, ts
FROM news_articles
WHERE ts >= TIMESTAMPTZ '2024-01-15 00:00:00+00' AND ts < TIMESTAMPTZ '2024-01-28 00:00:00+00'
  AND tier IN (served_by, 'both')
QUALIFY row_number() OVER (PARTITION BY article_id, category ORDER BY seq) = 1
