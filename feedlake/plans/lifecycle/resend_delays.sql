-- Records with several copies, by the whole hours between storing the first and the last.
WITH logs AS (
    SELECT 'arxiv' AS feed, [id] AS record_key, stored_at FROM arxiv_papers
    UNION ALL
    SELECT 'github', [event_id], stored_at FROM github_events
    UNION ALL
    SELECT 'news', [article_id, category], stored_at FROM news_articles
    UNION ALL
    SELECT 'dns', [query_id], stored_at FROM dns_messages
), resent AS (
    SELECT feed, (epoch_us(max(stored_at)) - epoch_us(min(stored_at))) // 3600000000 AS hours,
           count(*) - 1 AS n_extra
    FROM logs
    GROUP BY feed, record_key
    HAVING n_extra > 0
)
SELECT feed, hours, count(*) AS n_records, CAST(sum(n_extra) AS BIGINT) AS n_extra_copies
FROM resent
GROUP BY ALL
