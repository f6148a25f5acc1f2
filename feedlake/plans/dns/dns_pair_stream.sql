-- Each answered query with its earliest response.
WITH messages AS (
    SELECT * FROM dns_messages QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY seq) = 1
), compared AS (
    SELECT * REPLACE (regexp_replace(lower(domain), '\.$', '') AS domain) FROM messages
), lookups AS (
    SELECT q.*, r.query_id AS response_id, r.flags & 15 AS response_code,
           epoch_us(r.ts) - epoch_us(q.ts) AS latency_us
    FROM compared q
    LEFT JOIN compared r
        ON r.is_response AND r.message_id = q.message_id AND r.record_type = q.record_type
        AND r.domain = q.domain AND r.client IS NOT DISTINCT FROM q.client
        AND epoch_us(r.ts) - epoch_us(q.ts) BETWEEN 0 AND 300000000
    WHERE NOT q.is_response
    QUALIFY row_number() OVER (PARTITION BY q.query_id ORDER BY r.ts, r.seq) = 1
)
SELECT query_id, response_id, latency_us, response_code FROM lookups WHERE response_id IS NOT NULL
