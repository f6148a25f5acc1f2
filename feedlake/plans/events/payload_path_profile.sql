-- Every path and type inside the payloads of each event type.
WITH RECURSIVE first_events AS (
    SELECT * FROM github_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
), parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS doc FROM first_events
), nodes AS (
    SELECT event_id, n.id, n.parent, n.key, n.type
    FROM parsed, json_tree(parsed.doc) n
    WHERE json_type(parsed.doc) = 'OBJECT'
), walked(event_id, id, type, path) AS (
    SELECT event_id, id, type, CAST(NULL AS VARCHAR) FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT n.event_id, n.id, n.type,
           CASE WHEN w.type = 'ARRAY' THEN w.path || '[]' ELSE concat(w.path || '.', n.key) END
    FROM walked w
    JOIN nodes n ON n.event_id = w.event_id AND n.parent = w.id
), typed AS (
    SELECT event_id, event_type, ts, path,
           CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number'
                WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number' ELSE lower(type) END
               AS json_type
    FROM walked JOIN first_events USING (event_id)
    WHERE path IS NOT NULL
), conflicts AS (
    SELECT path, count(DISTINCT json_type) FILTER (json_type <> 'null') >= 2 AS conflict
    FROM typed
    GROUP BY path
)
SELECT event_type, path, json_type, count(DISTINCT event_id) AS n_events, min(ts) AS first_seen,
       conflict
FROM typed JOIN conflicts USING (path)
GROUP BY ALL
