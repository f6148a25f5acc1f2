-- Samples per two-hour block on 29 February, 21:00. Those of 30 days stay, as far as 100 GB reach.
WITH sized AS (
    SELECT ts, ts >= TIMESTAMPTZ '2024-01-30 21:00:00+00' AS is_young,
           16 + strlen(concat(metric, array_to_string(map_keys(labels), ''),
                              array_to_string(map_values(labels), ''))) AS size
    FROM metric_samples
), blocks AS (
    SELECT timezone('UTC', time_bucket(INTERVAL 2 HOUR, timezone('UTC', ts))) AS block_start,
           count(*) AS n, count(*) FILTER (is_young) AS n_young,
           CAST(coalesce(sum(size) FILTER (is_young), 0) AS BIGINT) AS young_bytes
    FROM sized
    GROUP BY ALL
), judged AS (
    SELECT *, sum(young_bytes) OVER (ORDER BY block_start DESC) <= 107374182400 AS fits FROM blocks
)
SELECT block_start, if(fits, n_young, 0) AS n_kept, n - n_kept AS n_expired,
       if(fits, young_bytes, 0) AS kept_bytes
FROM judged
