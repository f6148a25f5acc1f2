-- Unusable bodies and entries, each with the first reason that applies.
WITH bodies AS (
    SELECT response_id, feed, body,
           json_extract(CASE WHEN json_valid(body) THEN CAST(body AS JSON) END,
                        CASE feed WHEN 'github' THEN '$' ELSE '$.articles' END) AS listed
    FROM api_responses
    WHERE feed IN ('github', 'news') AND status < 400
), entries AS (
    SELECT response_id, feed, unnest(items) AS entry, generate_subscripts(items, 1) - 1 AS position
    FROM (SELECT *, json_extract(listed, '$[*]') AS items FROM bodies)
), timed AS (
    SELECT *,
           entry ->> (CASE feed WHEN 'github' THEN '$.created_at' ELSE '$.publishedAt' END)
               AS stamp,
           CASE WHEN regexp_full_match(stamp, '\d{4}(-\d\d?){2}T\d\d?(:\d\d?){2}Z')
                THEN try_strptime(stamp, '%Y-%m-%dT%H:%M:%SZ')
           END AS moment,
           CASE feed WHEN 'github' THEN
                json_exists(entry, '$.id') AND json_exists(entry, '$.type')
                AND json_exists(entry, '$.repo.name') AND json_exists(entry, '$.actor.login')
                AND json_exists(entry, '$.payload') AND json_exists(entry, '$.created_at')
           ELSE json_exists(entry, '$.title') AND json_exists(entry, '$.content')
                AND json_exists(entry, '$.source.name') AND json_exists(entry, '$.author')
                AND json_exists(entry, '$.url') AND json_exists(entry, '$.publishedAt')
           END AS complete
    FROM entries
), result AS (
    SELECT response_id, CAST(position AS INTEGER) AS position, feed,
           CASE WHEN json_type(entry) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN NOT complete THEN 'missing_key'
                WHEN feed = 'news' AND (entry ->> '$.url') IS NULL THEN 'null_url'
                WHEN moment IS NULL THEN 'bad_time' END AS reason,
           coalesce(CAST(entry AS VARCHAR), 'null') AS raw
    FROM timed
    WHERE reason IS NOT NULL
    UNION ALL
    SELECT response_id, -1, feed, 'bad_body', body
    FROM bodies
    WHERE json_type(listed) IS DISTINCT FROM 'ARRAY'
)
-- Entries are stored with their keys in order.
SELECT * REPLACE (CASE WHEN position < 0 THEN raw ELSE json_normalize(raw) END AS raw)
FROM result
