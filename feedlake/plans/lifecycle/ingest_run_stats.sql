-- Throughput, latency percentiles and failed cold writes per feed and commit day.
WITH logs AS (
    SELECT 'arxiv' AS feed, id AS record_key, seq, ts, stored_at, tier FROM arxiv_papers
    UNION ALL
    SELECT 'github', event_id, seq, ts, stored_at, tier FROM github_events
    UNION ALL
    SELECT 'news', article_id || '/' || category, seq, ts, stored_at, tier FROM news_articles
    UNION ALL
    SELECT 'dns', query_id, seq, ts, stored_at, tier FROM dns_messages
), delays AS (
    SELECT *, CAST(timezone('UTC', stored_at) AS DATE) AS day,
           (epoch_us(stored_at) - epoch_us(ts)) / 1e6 AS latency
    FROM logs
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feed, day ORDER BY latency) AS place,
           count(*) OVER (PARTITION BY feed, day) AS n
    FROM delays
)
SELECT feed, day, count(*) AS n_rows, count(DISTINCT stored_at) AS n_batches,
       count(*) / 86400 AS rows_per_second,
       min(latency) FILTER (place * 100 >= n * 50) AS p50_seconds,
       min(latency) FILTER (place * 100 >= n * 95) AS p95_seconds,
       min(latency) FILTER (place * 100 >= n * 99) AS p99_seconds,
       count(*) FILTER (tier = 'hot') / count(*) AS cold_failure_rate
FROM ranked
GROUP BY feed, day
