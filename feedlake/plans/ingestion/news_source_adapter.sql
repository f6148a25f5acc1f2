-- The second provider's usable stories as standard articles.
WITH entries AS (
    SELECT request, unnest(json_extract(CASE WHEN json_valid(body) THEN CAST(body AS JSON) END,
                                        '$.stories[*]')) AS entry
    FROM api_responses
    WHERE feed = 'wire' AND status < 400
), timed AS (
    SELECT *, TRY_CAST(entry ->> '$.posted' AS BIGINT) AS posted,
           CASE WHEN posted BETWEEN 0 AND 253402300799 THEN make_timestamp(posted * 1000000) END
               AS moment
    FROM entries
    WHERE json_type(entry, '$.posted') IN ('BIGINT', 'UBIGINT')
)
SELECT sha256((entry ->> '$.link') || strftime(moment, '%Y-%m-%dT%H:%M:%SZ')) AS article_id,
       entry ->> '$.headline' AS title, entry ->> '$.story' AS content,
       entry ->> '$.outlet' AS source,
       coalesce(nullif(entry ->> '$.byline', ''), 'Unknown') AS author, request AS category,
       entry ->> '$.link' AS url, timezone('UTC', moment) AS timestamp,
       CAST(year(moment) AS INTEGER) AS year, CAST(month(moment) AS INTEGER) AS month,
       CAST(day(moment) AS INTEGER) AS day
FROM timed
WHERE moment IS NOT NULL AND url IS NOT NULL
