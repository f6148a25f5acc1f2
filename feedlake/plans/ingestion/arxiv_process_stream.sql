-- Each paper's first valid message.
WITH parsed AS (
    SELECT seq, CASE WHEN json_valid(message) THEN CAST(message AS JSON) END AS doc
    FROM topic_messages
    WHERE topic = 'arxiv_raw'
), timed AS (
    SELECT *, doc ->> '$.timestamp' AS stamp,
           CASE WHEN regexp_full_match(stamp, '\d{4}(-\d\d?){2}T\d\d?(:\d\d?){2}(\.\d+)?Z?')
                THEN try_strptime(rtrim(stamp, 'Z'), ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f'])
           END AS moment
    FROM parsed
)
SELECT doc ->> '$.id' AS id,
       doc ->> '$.title' AS title,
       doc ->> '$.abstract' AS abstract,
       CASE json_type(doc, '$.authors') WHEN 'ARRAY' THEN doc ->> '$.authors[*]'
            WHEN 'NULL' THEN NULL ELSE [doc ->> '$.authors'] END AS authors,
       doc ->> '$.category' AS category,
       timezone('UTC', moment) AS timestamp,
       CASE WHEN regexp_full_match(CAST(doc -> '$.year' AS VARCHAR), '-?\d+|"\d+"')
            THEN TRY_CAST(doc ->> '$.year' AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(CAST(doc -> '$.month' AS VARCHAR), '-?\d+|"\d+"')
            THEN TRY_CAST(doc ->> '$.month' AS INTEGER) END AS month,
       CASE WHEN regexp_full_match(CAST(doc -> '$.day' AS VARCHAR), '-?\d+|"\d+"')
            THEN TRY_CAST(doc ->> '$.day' AS INTEGER) END AS day,
       moment >= TIMESTAMP '2024-01-21' AS in_hot
FROM timed
WHERE moment IS NOT NULL AND (doc ->> '$.id') IS NOT NULL
  AND json_exists(doc, '$.title') AND json_exists(doc, '$.abstract')
  AND json_exists(doc, '$.authors') AND json_exists(doc, '$.category')
  AND json_exists(doc, '$.year') AND json_exists(doc, '$.month')
  AND json_exists(doc, '$.day')
QUALIFY row_number() OVER (PARTITION BY doc ->> '$.id' ORDER BY seq) = 1
