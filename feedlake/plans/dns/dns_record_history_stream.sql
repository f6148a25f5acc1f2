-- Each record that a response's first copy lists: when it was seen, how often, and with what TTL.
WITH listed AS (
    SELECT query_id, ts, unnest(answers) AS answer
    FROM (FROM dns_messages QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY seq) = 1)
    WHERE is_response
)
SELECT regexp_replace(lower(answer.name), '\.$', '') AS name, answer.type AS type,
       CASE WHEN answer.type IN ('CNAME', 'NS', 'PTR')
            THEN regexp_replace(lower(answer.data), '\.$', '') ELSE answer.data END AS data,
       min(ts) AS first_seen, max(ts) AS last_seen, count(DISTINCT query_id) AS n_responses,
       min(answer.ttl) AS min_ttl, max(answer.ttl) AS max_ttl
FROM listed
WHERE answer.name IS NOT NULL AND answer.type IS NOT NULL AND answer.data IS NOT NULL
GROUP BY ALL
