-- Each row's distinct author names as First Last, in their original order.
WITH spaced AS (
    SELECT seq, trim(regexp_replace(unnest(authors), '[ \t\r\n]+', ' ', 'g'), ' ') AS written,
           generate_subscripts(authors, 1) AS place
    FROM arxiv_papers
), names AS (
    SELECT seq, min(place) AS place,
           CASE WHEN len(sides) = 2
                THEN trim(trim(sides[2], ' ') || ' ' || trim(sides[1], ' '), ' ')
                ELSE written END AS author
    FROM (SELECT *, string_split(written, ',') AS sides FROM spaced)
    WHERE author <> ''
    GROUP BY ALL
), lists AS (
    SELECT seq, list(author ORDER BY place) AS normalized FROM names GROUP BY seq
)
SELECT seq, id, CASE WHEN authors IS NOT NULL THEN coalesce(normalized, []) END AS authors
FROM arxiv_papers
LEFT JOIN lists USING (seq)
