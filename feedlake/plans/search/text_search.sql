-- The 100 recent articles with the best BM25 score for three terms.
WITH articles AS (
    SELECT * FROM news_articles QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY seq) = 1
), recent AS (
    SELECT * FROM articles WHERE ts >= TIMESTAMPTZ '2024-01-21 00:00:00+00'
), texts AS (
    SELECT article_id, 'title' AS field, title AS text FROM recent
    UNION ALL
    SELECT article_id, 'content', content FROM recent
), words AS (
    SELECT article_id, field, lower(unnest(found)) AS word,
           generate_subscripts(found, 1) - 1 AS place
    FROM (SELECT *, regexp_extract_all(text, '[\p{L}\p{N}]+') AS found FROM texts)
), terms AS (
    SELECT article_id, field, place,
           CASE WHEN length(word) <= 3 THEN word
                WHEN word LIKE '%ies' THEN regexp_replace(word, 'ies$', 'y')
                ELSE regexp_replace(word, '([^su])s$', '\1') END AS term
    FROM words
    WHERE word <> 's' AND word NOT IN (SELECT lower(term) FROM lexicon WHERE is_stop)
), counts AS (
    SELECT article_id, field, term, count(*) AS tf FROM terms GROUP BY ALL
), lengths AS (
    SELECT article_id, field, sum(tf) AS dl FROM counts GROUP BY ALL
), corpus AS (
    SELECT field, count(*) AS n, avg(dl) AS avgdl FROM lengths GROUP BY ALL
), spread AS (
    SELECT field, term, count(*) AS df FROM counts GROUP BY ALL
), parts AS (
    SELECT article_id, term,
           ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))
               AS part
    FROM counts
    JOIN lengths USING (article_id, field) JOIN corpus USING (field) JOIN spread USING (field, term)
), scored AS (
    SELECT article_id, sum(part) AS score
    FROM parts
    WHERE term IN ('velmor', 'tasory', 'brenik')
    GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, article_id) AS INTEGER) AS rank,
       article_id, score
FROM scored
QUALIFY rank <= 100
