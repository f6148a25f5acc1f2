-- The commits, repositories and articles that cite each paper.
WITH papers AS (
    SELECT * FROM arxiv_papers QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
), articles AS (
    SELECT * FROM news_articles QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY seq) = 1
), first_events AS (
    SELECT * FROM github_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
), parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS doc FROM first_events
), commits AS (
    SELECT event_id, repository, ts, unnest(items) AS item,
           generate_subscripts(items, 1) - 1 AS position
    FROM (SELECT *, json_extract(doc, '$.commits[*]') AS items FROM parsed)
), texts AS (
    SELECT 'commit' AS kind, item ->> '$.message' AS text, repository, ts FROM commits
    UNION ALL
    SELECT 'article', content, NULL, ts FROM articles
), citations AS (
    SELECT kind, repository, ts,
           unnest(list_distinct(regexp_extract_all(text, '(?i)(?:arxiv:|/abs/)(\d{4}\.\d+)', 1)))
               AS id
    FROM texts
)
SELECT c.id, papers.id IS NOT NULL AS known, category,
       count(*) FILTER (kind = 'commit') AS n_commits, count(DISTINCT repository) AS n_repositories,
       count(*) FILTER (kind = 'article') AS n_articles, min(c.ts) AS first_cited_at
FROM citations c
LEFT JOIN papers ON papers.id = c.id
GROUP BY ALL
