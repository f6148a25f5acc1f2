-- The five recent papers with the best BM25 score for each of the 100 newest headlines.
WITH articles AS (
    SELECT * FROM news_articles QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY seq) = 1
), papers AS (
    SELECT * FROM arxiv_papers QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
), texts AS (
    SELECT id, 'abstract' AS field, abstract AS text FROM papers
    WHERE ts >= TIMESTAMPTZ '2024-01-21 00:00:00+00'
    UNION ALL
    (SELECT article_id, 'headline', title FROM articles ORDER BY ts DESC, article_id LIMIT 100)
), words AS (
    SELECT id, field, lower(unnest(found)) AS word,
           generate_subscripts(found, 1) - 1 AS place
    FROM (SELECT *, regexp_extract_all(text, '[\p{L}\p{N}]+') AS found FROM texts)
), terms AS (
    SELECT id, field, place,
           CASE WHEN length(word) <= 3 THEN word
                WHEN word LIKE '%ies' THEN regexp_replace(word, 'ies$', 'y')
                ELSE regexp_replace(word, '([^su])s$', '\1') END AS term
    FROM words
    WHERE word <> 's' AND word NOT IN (SELECT lower(term) FROM lexicon WHERE is_stop)
), counts AS (
    SELECT id, field, term, count(*) AS tf FROM terms GROUP BY ALL
), lengths AS (
    SELECT id, field, sum(tf) AS dl FROM counts GROUP BY ALL
), corpus AS (
    SELECT field, count(*) AS n, avg(dl) AS avgdl FROM lengths GROUP BY ALL
), spread AS (
    SELECT field, term, count(*) AS df FROM counts GROUP BY ALL
), parts AS (
    SELECT id, field, term,
           ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))
               AS part
    FROM counts
    JOIN lengths USING (id, field) JOIN corpus USING (field) JOIN spread USING (field, term)
), scored AS (
    SELECT question.id AS article_id, paper.id, sum(paper.part) AS score
    FROM counts question JOIN parts paper USING (term)
    WHERE question.field = 'headline' AND paper.field = 'abstract'
    GROUP BY ALL
)
SELECT article_id,
       CAST(row_number() OVER (PARTITION BY article_id ORDER BY round(score, 6) DESC, id)
           AS INTEGER)
           AS rank,
       id, score
FROM scored
QUALIFY rank <= 5
