-- The newest 100 papers of two days.
WITH papers AS (
    SELECT * FROM arxiv_papers QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
)
SELECT CAST(row_number() OVER (ORDER BY ts DESC, id) AS INTEGER) AS rank, id, title, category, ts
FROM papers
WHERE CAST(timezone('UTC', ts) AS DATE) IN (DATE '2024-01-29', DATE '2024-01-30')
QUALIFY rank <= 100
