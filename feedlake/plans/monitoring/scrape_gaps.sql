-- Stretches of more than two minutes without a sample of a target.
WITH scrapes AS (
    SELECT DISTINCT ts AS last_seen,
           coalesce(array_to_string(
               list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value),
               ','
           ), '') AS series
    FROM metric_samples
    WHERE metric = 'up' AND isfinite(value)
), pauses AS (
    SELECT series AS labels, last_seen,
           lead(last_seen) OVER (PARTITION BY series ORDER BY last_seen) AS back_at
    FROM scrapes
), measured AS (
    SELECT *, (epoch_us(coalesce(back_at, (SELECT max(ts) FROM metric_samples)))
               - epoch_us(last_seen)) / 1e6 AS seconds
    FROM pauses
)
SELECT * FROM measured WHERE seconds > 120
