-- The newest 1,000 commits that cite one paper.
WITH first_events AS (
    SELECT * FROM github_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
), parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS doc FROM first_events
), commits AS (
    SELECT event_id, repository, ts, unnest(items) AS item,
           generate_subscripts(items, 1) - 1 AS position
    FROM (SELECT *, json_extract(doc, '$.commits[*]') AS items FROM parsed)
)
SELECT CAST(row_number() OVER (ORDER BY ts DESC, event_id, position) AS INTEGER) AS rank, event_id,
       CAST(position AS INTEGER) AS position, item ->> '$.sha' AS sha,
       item ->> '$.message' AS message, repository, ts
FROM commits
WHERE '2101.00000' IN regexp_extract_all(message, '(?i)(?:arxiv:|/abs/)(\d{4}\.\d+)', 1)
QUALIFY rank <= 1000
