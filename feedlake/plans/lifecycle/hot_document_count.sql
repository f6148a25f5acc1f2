-- Rows, records and newest time of each hot table.
WITH logs AS (
    SELECT 'arxiv' AS feed, id AS record_key, seq, ts, stored_at, tier FROM arxiv_papers
    UNION ALL
    SELECT 'github', event_id, seq, ts, stored_at, tier FROM github_events
    UNION ALL
    SELECT 'news', article_id || '/' || category, seq, ts, stored_at, tier FROM news_articles
    UNION ALL
    SELECT 'dns', query_id, seq, ts, stored_at, tier FROM dns_messages
), hot AS (
    SELECT * FROM logs WHERE tier IN ('hot', 'both') AND ts >= TIMESTAMPTZ '2024-01-21 00:00:00+00'
)
SELECT feed || '_recent' AS hot_table, count(seq) AS n_documents,
       count(DISTINCT record_key) AS n_records, max(ts) AS newest_ts
FROM (VALUES ('arxiv'), ('github'), ('news'), ('dns')) feeds(feed)
LEFT JOIN hot USING (feed)
GROUP BY ALL
