-- Feed, ingestion time and word count of each paper and article row.
WITH records AS (
    SELECT 'arxiv' AS feed, seq, id AS record_id, abstract AS text FROM arxiv_papers
    UNION ALL
    SELECT 'news', seq, article_id, content FROM news_articles
)
SELECT feed, seq, record_id, TIMESTAMPTZ '2024-01-31 00:00:00+00' AS ingested_at,
       CAST(coalesce(len(regexp_extract_all(text, '[^ \t\r\n]+')), 0) AS INTEGER) AS word_count
FROM records
