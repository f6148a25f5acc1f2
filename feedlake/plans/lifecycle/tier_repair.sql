-- The first copy of each recent DNS record that only one tier holds, written to the other.
SELECT 'dns' AS feed, query_id AS record_key,
       CASE min(tier) WHEN 'hot' THEN 'cold' ELSE 'hot' END AS written_to,
       min(seq) AS seq, arg_min(ts, seq) AS ts
FROM dns_messages
WHERE ts >= TIMESTAMPTZ '2024-01-21 00:00:00+00' AND tier IN ('hot', 'cold', 'both')
GROUP BY query_id
HAVING bool_and(tier = 'hot') OR bool_and(tier = 'cold')
