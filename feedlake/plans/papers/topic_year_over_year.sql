-- Each category's yearly count and share, against the year before.
WITH papers AS (
    SELECT * FROM arxiv_papers QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
), yearly AS (
    SELECT category, CAST(year(timezone('UTC', ts)) AS INTEGER) AS year, count(*) AS n
    FROM papers
    GROUP BY ALL
)
SELECT y.category, y.year, y.n AS n_papers, y.n / sum(y.n) OVER (PARTITION BY y.year) AS share,
       y.n - p.n AS change, (y.n - p.n) / p.n AS growth
FROM yearly y
LEFT JOIN yearly p ON p.category IS NOT DISTINCT FROM y.category AND p.year = y.year - 1
