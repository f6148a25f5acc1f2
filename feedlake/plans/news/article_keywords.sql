-- Each article's ten best terms by TF-IDF over its content without tags.
WITH articles AS (
    SELECT * FROM news_articles QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY seq) = 1
), texts AS (
    SELECT article_id, regexp_replace(content, '<[A-Za-z/!][^>]*>', ' ', 'g') AS text FROM articles
), words AS (
    SELECT article_id, lower(unnest(found)) AS word,
           generate_subscripts(found, 1) - 1 AS place
    FROM (SELECT *, regexp_extract_all(text, '[\p{L}\p{N}]+') AS found FROM texts)
), terms AS (
    SELECT article_id, place,
           CASE WHEN length(word) <= 3 THEN word
                WHEN word LIKE '%ies' THEN regexp_replace(word, 'ies$', 'y')
                ELSE regexp_replace(word, '([^su])s$', '\1') END AS term
    FROM words
    WHERE word <> 's' AND word NOT IN (SELECT lower(term) FROM lexicon WHERE is_stop)
), counts AS (
    SELECT article_id, term, count(*) AS tf FROM terms GROUP BY ALL
), scored AS (
    SELECT article_id, term,
           tf * ln((SELECT count(DISTINCT article_id) FROM counts)
                   / count(*) OVER (PARTITION BY term))
               AS score
    FROM counts
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY round(score, 6) DESC, term)
           AS rank
    FROM scored
)
SELECT article_id, coalesce(list(term ORDER BY rank) FILTER (rank <= 10), []) AS keywords
FROM articles
LEFT JOIN ranked USING (article_id)
GROUP BY article_id
