-- The category whose keywords each article uses most.
WITH articles AS (
    SELECT * FROM news_articles QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY seq) = 1
), keywords AS (
    SELECT DISTINCT lower(term) AS word, category FROM lexicon WHERE category IS NOT NULL
), texts AS (
    SELECT article_id, 'title' AS field, title AS text FROM articles
    UNION ALL
    SELECT article_id, 'content', content FROM articles
), words AS (
    SELECT article_id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{N}]+'))) AS word FROM texts
), hits AS (
    SELECT article_id, category, count(*) AS n FROM words JOIN keywords USING (word) GROUP BY ALL
)
SELECT article_id, articles.category AS listed_category, hits.category AS keyword_category,
       coalesce(n, 0) AS n_hits
FROM articles
LEFT JOIN hits USING (article_id)
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY n DESC, hits.category) = 1
