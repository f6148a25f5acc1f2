-- Each IPv4 answer with the narrowest range that holds it.
WITH listed AS (
    SELECT seq, unnest(answers) AS a, generate_subscripts(answers, 1) - 1 AS position
    FROM dns_messages
), addresses AS (
    SELECT seq, position, a.data AS address, TRY_CAST(string_split(a.data, '.') AS BIGINT[]) AS o,
           CASE WHEN regexp_full_match(a.data, '\d{1,3}(\.\d{1,3}){3}') AND list_max(o) <= 255
                THEN ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] END AS number
    FROM listed
    WHERE a.type = 'A'
)
SELECT seq, CAST(position AS INTEGER) AS position, address, range_id, country
FROM addresses
LEFT JOIN ip_ranges ON number BETWEEN ip_from AND ip_to
QUALIFY row_number() OVER (
    PARTITION BY seq, position ORDER BY CAST(ip_to AS HUGEINT) - ip_from, range_id
) = 1
