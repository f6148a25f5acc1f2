-- Hours more than three standard deviations above a domain's previous 24.
WITH messages AS (
    SELECT * FROM dns_messages QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY seq) = 1
), compared AS (
    SELECT * REPLACE (regexp_replace(lower(domain), '\.$', '') AS domain) FROM messages
), hourly AS (
    SELECT domain, epoch_us(ts) // 3600000000 AS hour_no, count(*) AS n
    FROM compared
    WHERE NOT is_response AND domain IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT h.domain, h.hour_no, h.n, coalesce(sum(p.n), 0) AS total,
           coalesce(sum(p.n * p.n), 0) AS squares
    FROM hourly h
    LEFT JOIN hourly p ON p.domain = h.domain AND p.hour_no BETWEEN h.hour_no - 24 AND h.hour_no - 1
    WHERE h.n >= 5 AND h.hour_no >= (SELECT min(hour_no) + 24 FROM hourly)
    GROUP BY ALL
)
SELECT domain, timezone('UTC', make_timestamp(hour_no * 3600000000)) AS hour, n, total / 24 AS mean,
       sqrt(24 * squares - total * total) / 24 AS stddev
FROM judged
WHERE 24 * n > total AND (24 * n - total) * (24 * n - total) > 9 * (24 * squares - total * total)
