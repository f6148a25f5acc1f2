-- The mean lexicon weight of each article's words.
WITH articles AS (
    SELECT * FROM news_articles QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY seq) = 1
), weights AS (
    SELECT lower(term) AS word, max(weight) AS weight FROM lexicon GROUP BY ALL
), words AS (
    SELECT article_id, lower(unnest(regexp_extract_all(content, '[\p{L}\p{N}]+'))) AS word
    FROM articles
), scored AS (
    SELECT article_id, source, ts, count(word) AS n_terms, count(weight) AS n_scored,
           avg(weight) AS sentiment
    FROM articles LEFT JOIN words USING (article_id) LEFT JOIN weights USING (word)
    GROUP BY ALL
)
SELECT article_id, n_terms, n_scored, sentiment FROM scored
