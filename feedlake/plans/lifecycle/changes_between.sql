-- The rows that versions 2 and 3 added.
SELECT seq, version, 'insert' AS change_type, event_id, repository, ts
FROM (
    SELECT *,
           CASE WHEN stored_at < TIMESTAMPTZ '2024-01-08 00:00:00+00' THEN 1
                WHEN stored_at < TIMESTAMPTZ '2024-01-15 00:00:00+00' THEN 2
                WHEN stored_at < TIMESTAMPTZ '2024-01-22 00:00:00+00' THEN 3
                ELSE 4 END AS version
    FROM github_events
)
WHERE version IN (2, 3)
