-- Hands the least author name along shared papers until nothing changes.
WITH RECURSIVE papers AS (
    SELECT * FROM arxiv_papers QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
), spaced AS (
    SELECT seq, trim(regexp_replace(unnest(authors), '[ \t\r\n]+', ' ', 'g'), ' ') AS written,
           generate_subscripts(authors, 1) AS place
    FROM papers
), names AS (
    SELECT seq, min(place) AS place,
           CASE WHEN len(sides) = 2
                THEN trim(trim(sides[2], ' ') || ' ' || trim(sides[1], ' '), ' ')
                ELSE written END AS author
    FROM (SELECT *, string_split(written, ',') AS sides FROM spaced)
    WHERE author <> ''
    GROUP BY ALL
), grouped(author, group_name) USING KEY (author) AS (
    SELECT DISTINCT author, author FROM names
    UNION ALL
    SELECT names.author, min(offers.group_name)
    FROM (SELECT seq, min(group_name) AS group_name FROM grouped JOIN names USING (author)
          GROUP BY seq) offers
    JOIN names ON names.seq = offers.seq
    JOIN recurring.grouped held ON held.author = names.author
    WHERE offers.group_name < held.group_name
    GROUP BY names.author
), sizes AS (
    SELECT group_name, count(DISTINCT author) AS n_authors, count(DISTINCT seq) AS n_papers
    FROM grouped JOIN names USING (author)
    GROUP BY group_name
)
SELECT author, group_name, n_authors, n_papers FROM grouped JOIN sizes USING (group_name)
