-- Each row's plain content with its word count, mean word weight and most used category.
WITH visible AS (
    SELECT seq, article_id,
           regexp_replace(
               content,
               '(?is)<!--.*?-->|<script([\s/][^>]*)?>.*?</script\s*>'
                   || '|<style([\s/][^>]*)?>.*?</style\s*>',
               ' ', 'g'
           ).regexp_replace('<[A-Za-z/!][^>]*>', ' ', 'g') AS text
    FROM news_articles
), articles AS (
    SELECT seq, article_id,
           trim(
               text.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
                   .replace('&#39;', '''').replace('&nbsp;', ' ').replace('&amp;', '&')
                   .regexp_replace('[ \t\r\n]+', ' ', 'g'),
               ' '
           ) AS content
    FROM visible
), words AS (
    SELECT seq, lower(unnest(regexp_extract_all(content, '[\p{L}\p{N}]+'))) AS word FROM articles
), weights AS (
    SELECT lower(term) AS word, max(weight) AS weight FROM lexicon GROUP BY ALL
), keywords AS (
    SELECT DISTINCT lower(term) AS word, category FROM lexicon WHERE category IS NOT NULL
), tones AS (
    SELECT seq, avg(weight) AS sentiment FROM words JOIN weights USING (word) GROUP BY seq
), hits AS (
    SELECT seq, category, count(*) AS n FROM words JOIN keywords USING (word) GROUP BY ALL
), categories AS (
    SELECT seq, first(category ORDER BY n DESC, category) AS keyword_category FROM hits GROUP BY seq
)
SELECT seq, article_id, content,
       CAST(coalesce(len(regexp_extract_all(content, '[^ ]+')), 0) AS INTEGER) AS word_count,
       sentiment, keyword_category
FROM articles LEFT JOIN tones USING (seq) LEFT JOIN categories USING (seq)
