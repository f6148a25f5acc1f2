-- Each counter's growth per second over the last five minutes, at every minute.
WITH samples AS (
    SELECT metric, epoch_us(ts) AS us, max(value) AS value, any_value(labels) AS tags,
           coalesce(array_to_string(
               list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value),
               ','
           ), '') AS series
    FROM metric_samples
    WHERE isfinite(value)
      AND metric IN (
          'kafka_topic_partition_current_offset',
          'kafka_server_brokertopicmetrics_messagesin_total',
          'flink_taskmanager_job_task_operator_numRecordsOut',
          'elasticsearch_indices_search_query_time_seconds',
          'databricks_delta_operations_count'
      )
    GROUP BY ALL
), seen AS (
    SELECT *,
           60000000 * unnest(range((us + 59999999) // 60000000, (us + 300000000) // 60000000 + 1))
               AS tick_us
    FROM samples
), steps AS (
    SELECT *, lag(value) OVER (PARTITION BY metric, series, tick_us ORDER BY us) AS previous
    FROM seen
), rates AS (
    SELECT metric, series, tick_us, any_value(tags) AS tags, count(*) AS n_samples,
           count(*) FILTER (value < previous) AS n_resets,
           sum(CASE WHEN value < previous THEN value ELSE value - previous END)
               / ((max(us) - min(us)) / 1e6) AS value
    FROM steps
    GROUP BY metric, series, tick_us
    HAVING count(*) >= 2
)
SELECT metric, series AS labels, timezone('UTC', make_timestamp(tick_us)) AS tick, value AS rate,
       CAST(n_samples AS INTEGER) AS n_samples
FROM rates
