-- Each DNS record's first valid message, flattened.
WITH parsed AS (
    SELECT seq, CASE WHEN json_valid(message) THEN CAST(message AS JSON) END AS doc
    FROM topic_messages
    WHERE topic = 'dns_data'
), timed AS (
    SELECT *, doc ->> '$.timestamp' AS stamp,
           CASE WHEN regexp_full_match(stamp, '\d{4}(-\d\d?){2}T\d\d?(:\d\d?){2}(\.\d+)?Z?')
                THEN try_strptime(rtrim(stamp, 'Z'), ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f'])
           END AS moment
    FROM parsed
)
SELECT doc ->> '$.query_id' AS query_id,
       regexp_replace(lower(doc ->> '$.questions[0].name'), '\.$', '') AS domain,
       doc ->> '$.questions[0].type' AS record_type,
       list_aggregate(doc ->> '$.answers[*].data', 'string_agg', ',') AS response,
       timezone('UTC', moment) AS timestamp,
       CASE WHEN regexp_full_match(CAST(doc -> '$.year' AS VARCHAR), '-?\d+|"\d+"')
            THEN TRY_CAST(doc ->> '$.year' AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(CAST(doc -> '$.month' AS VARCHAR), '-?\d+|"\d+"')
            THEN TRY_CAST(doc ->> '$.month' AS INTEGER) END AS month,
       CASE WHEN regexp_full_match(CAST(doc -> '$.day' AS VARCHAR), '-?\d+|"\d+"')
            THEN TRY_CAST(doc ->> '$.day' AS INTEGER) END AS day,
       moment >= TIMESTAMP '2024-01-21' AS in_hot,
       CASE WHEN in_hot AND json_type(doc, '$.answers') = 'ARRAY'
            THEN CAST(json_array_length(doc, '$.answers') AS INTEGER) END AS n_hot_answers
FROM timed
WHERE moment IS NOT NULL AND (doc ->> '$.query_id') IS NOT NULL
  AND json_exists(doc, '$.year') AND json_exists(doc, '$.month')
  AND json_exists(doc, '$.day')
QUALIFY row_number() OVER (PARTITION BY doc ->> '$.query_id' ORDER BY seq) = 1
