-- The search terms of each paper's title and abstract, with their positions.
WITH papers AS (
    SELECT * FROM arxiv_papers QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
), texts AS (
    SELECT id, 'title' AS field, title AS text FROM papers
    UNION ALL
    SELECT id, 'abstract', abstract FROM papers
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
)
SELECT id, field, term, CAST(count(*) AS INTEGER) AS n,
       list(CAST(place AS INTEGER) ORDER BY place) AS positions
FROM terms
GROUP BY ALL
