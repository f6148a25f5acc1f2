-- The accepted events of all successful responses.
WITH entries AS (
    SELECT request, unnest(json_extract(CASE WHEN json_valid(body) THEN CAST(body AS JSON) END,
                                        '$[*]')) AS entry
    FROM api_responses
    WHERE feed = 'github' AND status < 400
), timed AS (
    SELECT *, entry ->> '$.created_at' AS stamp,
           CASE WHEN regexp_full_match(stamp, '\d{4}(-\d\d?){2}T\d\d?(:\d\d?){2}Z')
                THEN try_strptime(stamp, '%Y-%m-%dT%H:%M:%SZ')
           END AS moment
    FROM entries
), result AS (
    SELECT entry ->> '$.id' AS event_id, entry ->> '$.type' AS event_type,
           entry ->> '$.repo.name' AS repository, entry ->> '$.actor.login' AS "user",
           timezone('UTC', moment) AS timestamp,
           nullif(CAST(entry -> '$.payload' AS VARCHAR), 'null') AS payload,
           CAST(year(moment) AS INTEGER) AS year, CAST(month(moment) AS INTEGER) AS month,
           CAST(day(moment) AS INTEGER) AS day
    FROM timed
    WHERE moment IS NOT NULL
      AND json_exists(entry, '$.id') AND json_exists(entry, '$.type')
      AND json_exists(entry, '$.repo.name') AND json_exists(entry, '$.actor.login')
      AND json_exists(entry, '$.payload') AND json_exists(entry, '$.created_at')
)
-- Payloads are stored with their keys in order.
SELECT * REPLACE (json_normalize(payload) AS payload)
FROM result
