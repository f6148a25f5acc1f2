-- Each day's queries by the category of their domain's longest listed suffix.
WITH messages AS (
    SELECT * FROM dns_messages QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY seq) = 1
), compared AS (
    SELECT * REPLACE (regexp_replace(lower(domain), '\.$', '') AS domain)
    FROM messages
    WHERE NOT is_response AND domain IS NOT NULL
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
), counts AS (
    SELECT CAST(timezone('UTC', ts) AS DATE) AS day, category, count(*) AS n_queries,
           count(*) FILTER (score < 30) AS n_risky, count(DISTINCT client) AS n_clients
    FROM compared LEFT JOIN rated USING (domain)
    GROUP BY ALL
)
SELECT *, n_queries / sum(n_queries) OVER (PARTITION BY day) AS share FROM counts
