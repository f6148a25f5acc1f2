-- The ten terms in most headlines of each 24-hour window that starts every six hours.
WITH articles AS (
    SELECT * FROM news_articles QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY seq) = 1
), words AS (
    SELECT article_id, ts, lower(unnest(regexp_extract_all(title, '[\p{L}\p{N}]+'))) AS term
    FROM articles
), terms AS (
    SELECT * FROM words WHERE term NOT IN (SELECT lower(term) FROM lexicon WHERE is_stop)
), windowed AS (
    SELECT *, epoch_us(time_bucket(INTERVAL 6 HOUR, timezone('UTC', ts)))
                  - unnest([0, 1, 2, 3]) * 21600000000 AS start_us
    FROM terms
), counts AS (
    SELECT start_us, term, count(DISTINCT article_id) AS n_articles FROM windowed GROUP BY ALL
)
SELECT timezone('UTC', make_timestamp(start_us)) AS window_start,
       CAST(row_number() OVER (PARTITION BY start_us ORDER BY n_articles DESC, term) AS INTEGER)
           AS rank,
       term, n_articles
FROM counts
QUALIFY rank <= 10
