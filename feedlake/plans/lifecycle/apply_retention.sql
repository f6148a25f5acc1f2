-- Each hot day's rows before and after ten days' retention.
WITH logs AS (
    SELECT 'arxiv' AS feed, id AS record_key, seq, ts, stored_at, tier FROM arxiv_papers
    UNION ALL
    SELECT 'github', event_id, seq, ts, stored_at, tier FROM github_events
    UNION ALL
    SELECT 'news', article_id || '/' || category, seq, ts, stored_at, tier FROM news_articles
    UNION ALL
    SELECT 'dns', query_id, seq, ts, stored_at, tier FROM dns_messages
)
SELECT feed, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n_before,
       count(*) FILTER (ts >= TIMESTAMPTZ '2024-01-21 06:00:00+00') AS n_visible,
       n_visible = 0 AS dropped
FROM logs
WHERE tier IN ('hot', 'both')
GROUP BY feed, day
