-- Each message with the rating of its domain's longest listed suffix.
WITH compared AS (
    SELECT seq, regexp_replace(lower(domain), '\.$', '') AS domain FROM dns_messages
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
SELECT seq, domain, suffix, category, score FROM compared LEFT JOIN rated USING (domain)
