-- Papers per category at five levels of detail.
WITH papers AS (
    SELECT * FROM arxiv_papers QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
), dated AS (
    SELECT category, CAST(year(moment) AS INTEGER) AS year,
           CAST(quarter(moment) AS INTEGER) AS quarter, CAST(month(moment) AS INTEGER) AS month
    FROM (SELECT category, timezone('UTC', ts) AS moment FROM papers)
)
SELECT 'month' AS level, category, year, quarter, month, count(*) AS n_papers
FROM dated GROUP BY category, year, quarter, month
UNION ALL
SELECT 'quarter', category, year, quarter, NULL, count(*)
FROM dated GROUP BY category, year, quarter
UNION ALL
SELECT 'year', category, year, NULL, NULL, count(*) FROM dated GROUP BY category, year
UNION ALL
SELECT 'category', category, NULL, NULL, NULL, count(*) FROM dated GROUP BY category
UNION ALL
SELECT 'all', NULL, NULL, NULL, NULL, count(*) FROM dated HAVING count(*) > 0
