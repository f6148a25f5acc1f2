-- Both providers' usable articles, each once per category as it was first delivered.
WITH bodies AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc,
           CASE feed WHEN 'news' THEN doc -> '$.articles[*]' ELSE doc -> '$.stories[*]' END AS list
    FROM api_responses
    WHERE feed IN ('news', 'wire') AND status < 400
), entries AS (
    SELECT feed, response_id, request AS category, unnest(list) AS entry,
           generate_subscripts(list, 1) AS place
    FROM bodies
), mapped AS (
    SELECT *, entry ->> '$.title' AS title, entry ->> '$.content' AS content,
           entry ->> '$.source.name' AS source, entry ->> '$.author' AS byline,
           entry ->> '$.url' AS url, entry ->> '$.publishedAt' AS stamp
    FROM entries
    WHERE feed = 'news' AND json_exists(entry, '$.title') AND json_exists(entry, '$.content')
      AND json_exists(entry, '$.source.name') AND json_exists(entry, '$.author')
    UNION ALL
    SELECT *, entry ->> '$.headline', entry ->> '$.story', entry ->> '$.outlet',
           entry ->> '$.byline', entry ->> '$.link',
           CASE WHEN TRY_CAST(entry ->> '$.posted' AS BIGINT) BETWEEN 0 AND 253402300799 THEN
               strftime(make_timestamp(CAST(entry ->> '$.posted' AS BIGINT) * 1000000),
                        '%Y-%m-%dT%H:%M:%SZ')
           END
    FROM entries
    WHERE feed = 'wire' AND json_type(entry, '$.posted') IN ('BIGINT', 'UBIGINT')
), articles AS (
    SELECT *, sha256(url || stamp) AS article_id,
           try_strptime(stamp, '%Y-%m-%dT%H:%M:%SZ') AS moment
    FROM mapped
    WHERE url IS NOT NULL AND regexp_full_match(stamp, '\d{4}(-\d\d?){2}T\d\d?(:\d\d?){2}Z')
)
SELECT article_id, title, content, source, coalesce(nullif(byline, ''), 'Unknown') AS author,
       category, url, timezone('UTC', moment) AS timestamp, CAST(year(moment) AS INTEGER) AS year,
       CAST(month(moment) AS INTEGER) AS month, CAST(day(moment) AS INTEGER) AS day,
       list_sort(list_distinct(list(feed) OVER copies)) AS providers,
       count(*) OVER copies AS n_copies
FROM articles
WHERE moment IS NOT NULL
WINDOW copies AS (PARTITION BY article_id, category)
QUALIFY row_number() OVER (PARTITION BY article_id, category ORDER BY response_id, place) = 1
