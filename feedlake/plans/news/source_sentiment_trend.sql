-- Each source's mean article sentiment per week, and that of all sources.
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
), weekly AS (
    SELECT *, CAST(date_trunc('week', timezone('UTC', ts)) AS DATE) AS week FROM scored
)
SELECT source, week, count(*) AS n_articles, count(sentiment) AS n_scored,
       avg(sentiment) AS sentiment, any_value(overall) AS all_sources_sentiment
FROM (SELECT *, avg(sentiment) OVER (PARTITION BY week) AS overall FROM weekly)
GROUP BY source, week
