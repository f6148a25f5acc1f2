-- Recent records whose copies are all in one tier.
WITH logs AS (
    SELECT 'arxiv' AS feed, id AS record_key, seq, ts, stored_at, tier FROM arxiv_papers
    UNION ALL
    SELECT 'github', event_id, seq, ts, stored_at, tier FROM github_events
    UNION ALL
    SELECT 'news', article_id || '/' || category, seq, ts, stored_at, tier FROM news_articles
    UNION ALL
    SELECT 'dns', query_id, seq, ts, stored_at, tier FROM dns_messages
)
SELECT feed, record_key, CASE min(tier) WHEN 'hot' THEN 'cold' ELSE 'hot' END AS missing_from,
       min(seq) AS seq, arg_min(ts, seq) AS ts
FROM logs
WHERE ts >= TIMESTAMPTZ '2024-01-21 00:00:00+00' AND tier IN ('hot', 'cold', 'both')
GROUP BY feed, record_key
HAVING bool_and(tier = 'hot') OR bool_and(tier = 'cold')
