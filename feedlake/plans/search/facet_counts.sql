-- Hot rows per keyword value and hour.
SELECT feed, field, value, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour,
       count(*) AS n
FROM (
    SELECT 'arxiv' AS feed, 'category' AS field, category AS value, ts, tier FROM arxiv_papers
    UNION ALL SELECT 'github', 'event_type', event_type, ts, tier FROM github_events
    UNION ALL SELECT 'news', 'source', source, ts, tier FROM news_articles
    UNION ALL SELECT 'news', 'category', category, ts, tier FROM news_articles
    UNION ALL SELECT 'dns', 'record_type', record_type, ts, tier FROM dns_messages
)
WHERE tier IN ('hot', 'both') AND ts >= TIMESTAMPTZ '2024-01-21 00:00:00+00' AND value IS NOT NULL
GROUP BY ALL
