-- Each record's first copy in the first load that has it.
SELECT article_id, category, load_no, seq, title, ts, CAST(timezone('UTC', ts) AS DATE) AS day
FROM (
    SELECT *,
           CASE WHEN stored_at < TIMESTAMPTZ '2024-01-21 00:00:00+00' THEN 1
                WHEN stored_at < TIMESTAMPTZ '2024-01-26 00:00:00+00' THEN 2
                ELSE 3 END AS load_no
    FROM news_articles
)
QUALIFY row_number() OVER (PARTITION BY article_id, category ORDER BY load_no, seq) = 1
