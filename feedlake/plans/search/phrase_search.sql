-- Where recent articles have a phrase's two terms at the phrase's distance from each other.
WITH phrases (phrase, first_term, last_term, distance) AS (
    VALUES ('velmor tasories', 'velmor', 'tasory', 1),
           ('velmor munudak', 'velmor', 'munudak', 1),
           ('velmor of brenik', 'velmor', 'brenik', 2)
), articles AS (
    SELECT * FROM news_articles QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY seq) = 1
), texts AS (
    SELECT article_id, unnest(['title', 'content']) AS field, unnest([title, content]) AS text
    FROM articles
    WHERE ts >= TIMESTAMPTZ '2024-01-21 00:00:00+00'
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
    WHERE word NOT IN (SELECT lower(term) FROM lexicon WHERE is_stop)
)
SELECT phrase, a.article_id, a.field, count(*) AS n_matches,
       CAST(min(a.place) AS INTEGER) AS first_position
FROM phrases
JOIN terms a ON a.term = first_term
JOIN terms b ON b.term = last_term AND b.article_id = a.article_id AND b.field = a.field
            AND b.place = a.place + distance
GROUP BY ALL
