-- Hot rows in a time range with one exact value per feed.
SELECT feed, seq, record_id, ts
FROM (
    SELECT 'arxiv' AS feed, seq, id AS record_id, ts, tier FROM arxiv_papers
    WHERE list_contains(authors, 'Ilvane Dorquessi')
    UNION ALL
    SELECT 'github', seq, event_id, ts, tier FROM github_events WHERE repository = 'orvalix/tensil'
    UNION ALL
    SELECT 'news', seq, article_id, ts, tier FROM news_articles WHERE author = 'Unknown'
    UNION ALL
    SELECT 'dns', seq, query_id, ts, tier FROM dns_messages WHERE domain = 'api.veldrano.example'
)
WHERE tier IN ('hot', 'both')
  AND ts >= TIMESTAMPTZ '2024-01-22 00:00:00+00' AND ts < TIMESTAMPTZ '2024-01-31 00:00:00+00'
