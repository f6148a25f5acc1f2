-- The nearest harmful domain along shared addresses, found level by level.
WITH RECURSIVE links AS (
    SELECT DISTINCT regexp_replace(lower(a.name), '\.$', '') AS domain, a.data AS address
    FROM (SELECT unnest(answers) AS a FROM dns_messages)
    WHERE a.type = 'A' AND a.name IS NOT NULL AND regexp_full_match(a.data, '\d{1,3}(\.\d{1,3}){3}')
      AND list_max(TRY_CAST(string_split(a.data, '.') AS INTEGER[])) <= 255
), ratings AS (
    SELECT regexp_replace(lower(suffix), '\.$', '') AS suffix, category, score FROM domain_ratings
), suffixes AS (
    SELECT domain, array_to_string(parts[unnest(range(1, len(parts) + 1)):], '.') AS suffix
    FROM (SELECT DISTINCT domain, string_split(domain, '.') AS parts FROM links)
), rated AS (
    SELECT * FROM suffixes JOIN ratings USING (suffix)
    QUALIFY row_number() OVER (
        PARTITION BY domain ORDER BY length(suffix) DESC, score NULLS LAST, category NULLS LAST
    ) = 1
), reached(domain, n_hops, origin) USING KEY (domain) AS (
    SELECT domain, 0, domain FROM rated WHERE score < 30
    UNION ALL
    SELECT there.domain, min(n_hops) + 1, min(origin)
    FROM reached
    JOIN links here ON here.domain = reached.domain
    JOIN links there ON there.address = here.address
    WHERE there.domain NOT IN (SELECT domain FROM recurring.reached)
    GROUP BY there.domain
)
SELECT * FROM reached
