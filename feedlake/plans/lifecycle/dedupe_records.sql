-- The first copy of each record, and how many there were.
WITH logs AS (
    SELECT 'arxiv' AS feed, id AS record_key, seq, ts, stored_at, tier FROM arxiv_papers
    UNION ALL
    SELECT 'github', event_id, seq, ts, stored_at, tier FROM github_events
    UNION ALL
    SELECT 'news', article_id || '/' || category, seq, ts, stored_at, tier FROM news_articles
    UNION ALL
    SELECT 'dns', query_id, seq, ts, stored_at, tier FROM dns_messages
)
SELECT feed, record_key, min(seq) AS kept_seq, arg_min(ts, seq) AS ts, count(*) AS n_copies
FROM logs
GROUP BY ALL
