-- Segments that end with the day or at a hundredth of all bytes.
WITH sized AS (
    SELECT seq, CAST(timezone('UTC', stored_at) AS DATE) AS day,
           coalesce(strlen(payload), 0) AS size
    FROM github_events
), placed AS (
    SELECT *, (sum(size) OVER (PARTITION BY day ORDER BY seq) - size)
                  // greatest((sum(size) OVER () + 99) // 100, 1) AS segment
    FROM sized
)
SELECT day, CAST(segment AS BIGINT) AS segment, count(*) AS n_rows,
       CAST(sum(size) AS BIGINT) AS n_bytes, min(seq) AS first_seq, max(seq) AS last_seq
FROM placed
GROUP BY ALL
