-- Each message with its domain's rating and the country of its first IPv4 answer.
WITH compared AS (
    SELECT seq, query_id, regexp_replace(lower(domain), '\.$', '') AS domain,
           list_filter(answers, lambda a: a.type = 'A')[1].data AS address
    FROM dns_messages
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
), addresses AS (
    SELECT DISTINCT address, TRY_CAST(string_split(address, '.') AS BIGINT[]) AS o,
           CASE WHEN regexp_full_match(address, '\d{1,3}(\.\d{1,3}){3}') AND list_max(o) <= 255
                THEN ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] END AS number
    FROM compared
), located AS (
    SELECT * FROM addresses JOIN ip_ranges ON number BETWEEN ip_from AND ip_to
    QUALIFY row_number() OVER (
        PARTITION BY address ORDER BY CAST(ip_to AS HUGEINT) - ip_from, range_id
    ) = 1
)
SELECT seq, query_id, domain, suffix, category, score, address, country
FROM compared LEFT JOIN rated USING (domain) LEFT JOIN located USING (address)
