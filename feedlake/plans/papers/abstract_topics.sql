-- Each abstract's five best terms by TF-IDF.
WITH papers AS (
    SELECT * FROM arxiv_papers QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
), words AS (
    SELECT id, lower(unnest(found)) AS word,
           generate_subscripts(found, 1) - 1 AS place
    FROM (SELECT *, regexp_extract_all(abstract, '[\p{L}\p{N}]+') AS found FROM papers)
), terms AS (
    SELECT id, place,
           CASE WHEN length(word) <= 3 THEN word
                WHEN word LIKE '%ies' THEN regexp_replace(word, 'ies$', 'y')
                ELSE regexp_replace(word, '([^su])s$', '\1') END AS term
    FROM words
    WHERE word <> 's' AND word NOT IN (SELECT lower(term) FROM lexicon WHERE is_stop)
), counts AS (
    SELECT id, term, count(*) AS tf FROM terms GROUP BY ALL
), scored AS (
    SELECT id, term,
           tf * ln((SELECT count(DISTINCT id) FROM counts) / count(*) OVER (PARTITION BY term))
               AS score
    FROM counts
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY round(score, 6) DESC, term) AS rank
    FROM scored
)
SELECT id, CAST(rank AS INTEGER) AS rank, term, score FROM ranked WHERE rank <= 5
