-- The accepted articles of all successful responses.
WITH entries AS (
    SELECT request, unnest(json_extract(CASE WHEN json_valid(body) THEN CAST(body AS JSON) END,
                                        '$.articles[*]')) AS entry
    FROM api_responses
    WHERE feed = 'news' AND status < 400
), timed AS (
    SELECT *, entry ->> '$.publishedAt' AS stamp,
           CASE WHEN regexp_full_match(stamp, '\d{4}(-\d\d?){2}T\d\d?(:\d\d?){2}Z')
                THEN try_strptime(stamp, '%Y-%m-%dT%H:%M:%SZ')
           END AS moment
    FROM entries
)
SELECT sha256((entry ->> '$.url') || stamp) AS article_id, entry ->> '$.title' AS title,
       entry ->> '$.content' AS content, entry ->> '$.source.name' AS source,
       coalesce(nullif(entry ->> '$.author', ''), 'Unknown') AS author, request AS category,
       entry ->> '$.url' AS url, timezone('UTC', moment) AS timestamp,
       CAST(year(moment) AS INTEGER) AS year, CAST(month(moment) AS INTEGER) AS month,
       CAST(day(moment) AS INTEGER) AS day
FROM timed
WHERE moment IS NOT NULL AND url IS NOT NULL
  AND json_exists(entry, '$.title') AND json_exists(entry, '$.content')
  AND json_exists(entry, '$.source.name') AND json_exists(entry, '$.author')
  AND json_exists(entry, '$.url') AND json_exists(entry, '$.publishedAt')
