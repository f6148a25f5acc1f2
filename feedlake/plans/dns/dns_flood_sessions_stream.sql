-- Runs of one client's queries in one zone with at least ten different names.
WITH messages AS (
    SELECT * FROM dns_messages QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY seq) = 1
), compared AS (
    SELECT * REPLACE (regexp_replace(lower(domain), '\.$', '') AS domain) FROM messages
), queries AS (
    SELECT seq, client, domain, regexp_extract(domain, '([^.]*\.)?[^.]*$') AS zone, ts
    FROM compared
    WHERE NOT is_response AND client IS NOT NULL AND domain IS NOT NULL
), paused AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY client, zone ORDER BY ts, seq)
        AS pause
    FROM queries
), numbered AS (
    SELECT *, count(*) FILTER (pause > 60000000) OVER (PARTITION BY client, zone ORDER BY ts, seq)
        AS session_no
    FROM paused
)
SELECT client, zone, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_queries,
       count(DISTINCT domain) AS n_domains
FROM numbered
GROUP BY client, zone, session_no
HAVING n_domains >= 10
