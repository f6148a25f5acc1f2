-- Events, distinct users and commits per day, repository and type.
WITH first_events AS (
    SELECT * FROM github_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
), parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS doc FROM first_events
)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, repository, event_type, count(*) AS n_events,
       count(DISTINCT lower(trim(login, ' '))) AS n_users,
       CAST(sum(coalesce(json_array_length(doc, '$.commits'), 0)) AS BIGINT) AS n_commits
FROM parsed
GROUP BY ALL
