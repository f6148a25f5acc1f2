-- Walks back from the names without a link; whatever that does not reach is in a loop.
WITH RECURSIVE listed AS (
    SELECT seq, ts, unnest(answers) AS a, generate_subscripts(answers, 1) AS place FROM dns_messages
), links AS (
    SELECT regexp_replace(lower(a.name), '\.$', '') AS name,
           regexp_replace(lower(a.data), '\.$', '') AS target
    FROM listed
    WHERE a.type = 'CNAME' AND a.name IS NOT NULL AND a.data IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY ts DESC, seq DESC, place DESC) = 1
), ending(name, final_name, n_hops) AS (
    SELECT name, target, 1 FROM links WHERE target NOT IN (SELECT name FROM links)
    UNION ALL
    SELECT links.name, final_name, n_hops + 1 FROM ending JOIN links ON links.target = ending.name
)
SELECT name, target, final_name, n_hops, n_hops IS NULL AS is_loop
FROM links
LEFT JOIN ending USING (name)
