-- Every query with every response that answers it.
WITH messages AS (
    SELECT * FROM dns_messages QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY seq) = 1
), compared AS (
    SELECT * REPLACE (regexp_replace(lower(domain), '\.$', '') AS domain) FROM messages
)
SELECT q.query_id, r.query_id AS response_id, q.domain, q.record_type, q.ts AS asked_at,
       epoch_us(r.ts) - epoch_us(q.ts) AS latency_us
FROM compared q
JOIN compared r
    ON r.is_response AND r.message_id = q.message_id AND r.record_type = q.record_type
    AND r.domain = q.domain AND r.client IS NOT DISTINCT FROM q.client
    AND epoch_us(r.ts) - epoch_us(q.ts) BETWEEN 0 AND 300000000
WHERE NOT q.is_response
