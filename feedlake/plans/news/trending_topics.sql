-- Each day's ten headline terms that most exceed their mean of the week before.
WITH articles AS (
    SELECT * FROM news_articles QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY seq) = 1
), words AS (
    SELECT article_id, ts, lower(unnest(regexp_extract_all(title, '[\p{L}\p{N}]+'))) AS term
    FROM articles
), terms AS (
    SELECT * FROM words WHERE term NOT IN (SELECT lower(term) FROM lexicon WHERE is_stop)
), counts AS (
    SELECT CAST(timezone('UTC', ts) AS DATE) AS day, term, count(*) AS n FROM terms GROUP BY ALL
), scored AS (
    SELECT c.day, c.term, c.n, coalesce(sum(p.n), 0) / 7 AS baseline, c.n / (baseline + 1) AS score
    FROM counts c
    LEFT JOIN counts p ON p.term = c.term AND p.day BETWEEN c.day - 7 AND c.day - 1
    GROUP BY c.day, c.term, c.n
)
SELECT day,
       CAST(row_number() OVER (PARTITION BY day ORDER BY round(score, 6) DESC, term) AS INTEGER)
           AS rank,
       term, n, baseline, score
FROM scored
QUALIFY rank <= 10
