-- The hot rows that each snapshot covers, and the first snapshot to cover each.
WITH stored AS (
    SELECT 'arxiv' AS feed, seq, ts, stored_at, tier, title AS detail FROM arxiv_papers
    UNION ALL SELECT 'github', seq, ts, stored_at, tier, payload FROM github_events
    UNION ALL SELECT 'news', seq, ts, stored_at, tier, title FROM news_articles
    UNION ALL SELECT 'dns', seq, ts, stored_at, tier, domain FROM dns_messages
), snapshots(snapshot_no, taken_at) AS (
    VALUES (1, TIMESTAMPTZ '2024-01-28 00:00:00+00'), (2, TIMESTAMPTZ '2024-01-31 00:00:00+00')
)
SELECT snapshot_no, feed, seq, min(snapshot_no) OVER (PARTITION BY feed, seq) AS copied_by, ts,
       detail
FROM stored JOIN snapshots ON stored_at < taken_at AND ts >= taken_at - INTERVAL 240 HOUR
WHERE tier IN ('hot', 'both')
