-- Statistics of each term in the titles and contents of recent articles.
WITH articles AS (
    SELECT * FROM news_articles QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY seq) = 1
), recent AS (
    SELECT * FROM articles WHERE ts >= TIMESTAMPTZ '2024-01-21 00:00:00+00'
), texts AS (
    SELECT article_id, ts, 'title' AS field, title AS text FROM recent
    UNION ALL
    SELECT article_id, ts, 'content', content FROM recent
), words AS (
    SELECT article_id, ts, field, lower(unnest(found)) AS word,
           generate_subscripts(found, 1) - 1 AS place
    FROM (SELECT *, regexp_extract_all(text, '[\p{L}\p{N}]+') AS found FROM texts)
), terms AS (
    SELECT article_id, ts, field, place,
           CASE WHEN length(word) <= 3 THEN word
                WHEN word LIKE '%ies' THEN regexp_replace(word, 'ies$', 'y')
                ELSE regexp_replace(word, '([^su])s$', '\1') END AS term
    FROM words
    WHERE word <> 's' AND word NOT IN (SELECT lower(term) FROM lexicon WHERE is_stop)
)
SELECT field, term, count(DISTINCT article_id) AS n_documents, count(*) AS n_occurrences,
       max(ts) AS newest_ts
FROM terms
GROUP BY ALL
