-- The clients and days with queries for domains that score below 30.
WITH messages AS (
    SELECT * FROM dns_messages QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY seq) = 1
), compared AS (
    SELECT * REPLACE (regexp_replace(lower(domain), '\.$', '') AS domain) FROM messages
), ratings AS (
    SELECT regexp_replace(lower(suffix), '\.$', '') AS suffix, category, score FROM domain_ratings
), suffixes AS (
    SELECT domain, array_to_string(parts[unnest(range(1, len(parts) + 1)):], '.') AS suffix
    FROM (SELECT DISTINCT domain, string_split(domain, '.') AS parts FROM compared)
), rated AS (
    SELECT * FROM suffixes JOIN ratings USING (suffix)
    QUALIFY row_number() OVER (
        PARTITION BY domain ORDER BY length(suffix) DESC, score NULLS LAST, category NULLS LAST
    ) = 1
)
SELECT client, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n_queries,
       count(*) FILTER (score < 30) AS n_risky,
       count(DISTINCT domain) FILTER (score < 30) AS n_risky_domains,
       first(domain ORDER BY score NULLS LAST, domain) AS worst_domain, min(score) AS worst_score
FROM compared
LEFT JOIN rated USING (domain)
WHERE NOT is_response AND client IS NOT NULL
GROUP BY client, day
HAVING n_risky > 0
