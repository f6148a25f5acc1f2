-- Three searches in the payloads of hot events, with the matches counted by two paths each.
WITH searches(search, wanted_path, wanted, facets) AS (
    VALUES ('merged', 'pull_request.merged', 'true', ['pull_request.base.ref', 'number']),
           ('bugs', 'issue.labels', 'bug', ['action', 'issue.labels']),
           ('main', 'ref', 'refs/heads/main', ['commits.distinct', 'forced'])
), hot AS MATERIALIZED (
    SELECT seq, ts, payload
    FROM github_events
    WHERE tier IN ('hot', 'both') AND ts >= TIMESTAMPTZ '2024-01-21 00:00:00+00'
      AND json_valid(payload)
), keywords AS (
    SELECT DISTINCT seq, ts, regexp_replace(node.fullkey[3:], '\[\d+\]|"', '', 'g') AS path,
           node.value ->> '$' AS value
    FROM hot, json_tree(payload) AS node
    WHERE node.type IN ('VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT')
), matches AS (
    SELECT search, facets, seq, count(*) OVER (PARTITION BY search) AS n_matches
    FROM searches JOIN keywords ON path = wanted_path AND value = wanted
)
SELECT search, path, value, count(*) AS n_rows, max(ts) AS newest_ts, n_matches
FROM matches JOIN keywords USING (seq)
WHERE list_contains(facets, path)
GROUP BY ALL
