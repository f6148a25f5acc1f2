-- Each event's first valid message.
WITH parsed AS (
    SELECT seq, CASE WHEN json_valid(message) THEN CAST(message AS JSON) END AS doc
    FROM topic_messages
    WHERE topic = 'github_events'
), timed AS (
    SELECT *, doc ->> '$.timestamp' AS stamp,
           CASE WHEN regexp_full_match(stamp, '\d{4}(-\d\d?){2}T\d\d?(:\d\d?){2}(\.\d+)?Z?')
                THEN try_strptime(rtrim(stamp, 'Z'), ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f'])
           END AS moment
    FROM parsed
), result AS (
    SELECT doc ->> '$.event_id' AS event_id,
           nullif(doc ->> '$.event_type', '') AS event_type,
           doc ->> '$.repository' AS repository,
           doc ->> '$.user' AS "user",
           timezone('UTC', moment) AS timestamp,
           nullif(CAST(doc -> '$.payload' AS VARCHAR), 'null') AS payload,
           CASE WHEN regexp_full_match(CAST(doc -> '$.year' AS VARCHAR), '-?\d+|"\d+"')
                THEN TRY_CAST(doc ->> '$.year' AS INTEGER) END AS year,
           CASE WHEN regexp_full_match(CAST(doc -> '$.month' AS VARCHAR), '-?\d+|"\d+"')
                THEN TRY_CAST(doc ->> '$.month' AS INTEGER) END AS month,
           CASE WHEN regexp_full_match(CAST(doc -> '$.day' AS VARCHAR), '-?\d+|"\d+"')
                THEN TRY_CAST(doc ->> '$.day' AS INTEGER) END AS day,
           moment >= TIMESTAMP '2024-01-21' AS in_hot
    FROM timed
    WHERE moment IS NOT NULL AND (doc ->> '$.event_id') IS NOT NULL
      AND json_exists(doc, '$.event_type') AND json_exists(doc, '$.repository')
      AND json_exists(doc, '$.user') AND json_exists(doc, '$.payload')
      AND json_exists(doc, '$.year') AND json_exists(doc, '$.month')
      AND json_exists(doc, '$.day')
    QUALIFY row_number() OVER (PARTITION BY doc ->> '$.event_id' ORDER BY seq) = 1
)
-- Payloads are stored with their keys in order.
SELECT * REPLACE (json_normalize(payload) AS payload)
FROM result
