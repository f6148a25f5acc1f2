-- Each paper's newest version, compared with the one in the starting table.
WITH starting AS (
    SELECT * FROM arxiv_papers
    WHERE stored_at < TIMESTAMPTZ '2024-01-21 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
), newest AS (
    SELECT * FROM arxiv_papers QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT n.id, n.seq, n.title, n.abstract, n.authors, n.category, n.ts,
       CASE WHEN s.id IS NULL THEN 'inserted'
            WHEN n.title IS DISTINCT FROM s.title OR n.abstract IS DISTINCT FROM s.abstract
                OR n.authors IS DISTINCT FROM s.authors OR n.category IS DISTINCT FROM s.category
                THEN 'updated'
            ELSE 'unchanged' END AS action
FROM newest n
LEFT JOIN starting s ON s.id = n.id
