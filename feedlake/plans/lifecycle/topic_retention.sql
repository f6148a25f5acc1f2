-- The messages of each partition on either side of the retention of its topic.
WITH judged AS (
    SELECT *,
           appended_at >= CASE WHEN topic IN ('arxiv_raw', 'github_events', 'news_feed', 'dns_data')
                               THEN TIMESTAMPTZ '2024-01-24 00:00:00+00'
                               ELSE TIMESTAMPTZ '2024-01-28 00:00:00+00' END AS kept
    FROM topic_messages
)
SELECT topic, partition_no, count(*) FILTER (kept) AS n_kept,
       count(*) FILTER (NOT kept) AS n_expired, min(offset_no) FILTER (kept) AS first_offset,
       CAST(coalesce(sum(strlen(message)) FILTER (NOT kept), 0) AS BIGINT) AS expired_bytes
FROM judged
GROUP BY ALL
