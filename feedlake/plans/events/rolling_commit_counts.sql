-- People's commits per language and day, and over the seven days up to it.
WITH first_events AS (
    SELECT * FROM github_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
), parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS doc FROM first_events
), kept AS (
    SELECT lang, CAST(timezone('UTC', ts) AS DATE) AS day, lower(trim(login, ' ')) AS person,
           coalesce(json_array_length(doc, '$.commits'), 0) AS n
    FROM parsed
    LEFT JOIN repos USING (repository)
    WHERE n > 0 AND NOT coalesce(ends_with(person, '[bot]'), false)
)
SELECT d.lang, d.day, CAST(sum(n) FILTER (k.day = d.day) AS BIGINT) AS n_commits,
       CAST(sum(n) AS BIGINT) AS commits_7d, count(DISTINCT person) AS users_7d
FROM (SELECT DISTINCT lang, day FROM kept) d
JOIN kept k ON k.lang IS NOT DISTINCT FROM d.lang AND k.day BETWEEN d.day - 6 AND d.day
GROUP BY d.lang, d.day
