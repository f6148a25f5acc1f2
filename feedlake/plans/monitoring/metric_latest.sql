-- Each series' newest sample of the last five minutes, at every minute.
WITH samples AS (
    SELECT metric, epoch_us(ts) AS us, max(value) AS value, any_value(labels) AS tags,
           coalesce(array_to_string(
               list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value),
               ','
           ), '') AS series
    FROM metric_samples
    WHERE isfinite(value)
    GROUP BY ALL
), seen AS (
    SELECT *,
           60000000 * unnest(range((us + 59999999) // 60000000, (us + 300000000) // 60000000 + 1))
               AS tick_us
    FROM samples
), latest AS (
    SELECT * FROM seen
    QUALIFY row_number() OVER (PARTITION BY metric, series, tick_us ORDER BY us DESC) = 1
)
SELECT metric, series AS labels, timezone('UTC', make_timestamp(tick_us)) AS tick, value,
       timezone('UTC', make_timestamp(us)) AS sample_ts
FROM latest
