-- Typed values from each event's payload.
WITH first_events AS (
    SELECT * FROM github_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
), parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS doc FROM first_events
), numbered AS (
    SELECT *, CASE WHEN json_exists(doc, '$.number') THEN doc -> '$.number'
                   ELSE doc -> '$.issue.number' END AS found
    FROM parsed
)
SELECT event_id, doc ->> '$.action' AS action,
       CASE WHEN regexp_full_match(CAST(found AS VARCHAR), '-?\d+|"\d+"')
            THEN TRY_CAST(found ->> '$' AS BIGINT) END AS number,
       CASE WHEN json_type(doc, '$.pull_request.merged') = 'BOOLEAN'
            THEN (doc ->> '$.pull_request.merged') = 'true' END AS merged,
       CASE WHEN json_type(doc, '$.commits') = 'ARRAY'
            THEN CAST(json_array_length(doc, '$.commits') AS INTEGER) END AS n_commits,
       doc ->> '$.commits[0].author.name' AS first_author,
       coalesce(json_exists(doc, '$.commits'), false) AS has_commits
FROM numbered
