-- Content without comments, scripts, styles and tags, decoded and evenly spaced.
WITH visible AS (
    SELECT seq, article_id,
           regexp_replace(
               content,
               '(?is)<!--.*?-->|<script([\s/][^>]*)?>.*?</script\s*>'
                   || '|<style([\s/][^>]*)?>.*?</style\s*>',
               ' ', 'g'
           ) AS text
    FROM news_articles
), untagged AS (
    SELECT * REPLACE (regexp_replace(text, '<[A-Za-z/!][^>]*>', ' ', 'g') AS text) FROM visible
), decoded AS (
    SELECT seq, article_id,
           text.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
               .replace('&#39;', '''').replace('&nbsp;', ' ').replace('&amp;', '&') AS plain
    FROM untagged
)
SELECT seq, article_id, trim(regexp_replace(plain, '[ \t\r\n]+', ' ', 'g'), ' ') AS clean_content
FROM decoded
