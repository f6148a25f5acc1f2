-- The samples of the last six hours under each selector that picks them.
WITH samples AS (
    SELECT metric, epoch_us(ts) AS us, max(value) AS value, any_value(labels) AS tags,
           coalesce(array_to_string(
               list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value),
               ','
           ), '') AS series
    FROM metric_samples
    WHERE isfinite(value)
      AND ts BETWEEN TIMESTAMPTZ '2024-01-30 18:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
    GROUP BY ALL
), selected AS (
    SELECT 'queue' AS selector, * FROM samples WHERE metric = 'up' AND tags['job'] = 'kafka'
    UNION ALL
    SELECT 'services', * FROM samples
    WHERE metric = 'up' AND tags['job'] IN ('kafka', 'flink', 'elasticsearch', 'databricks')
    UNION ALL
    SELECT 'recent_docs', * FROM samples
    WHERE metric = 'elasticsearch_indices_docs' AND contains(tags['index'], 'recent')
)
SELECT selector, series AS labels, timezone('UTC', make_timestamp(us)) AS ts, value FROM selected
