-- All fourteen panels at every minute of the last six hours.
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
), panels AS (
    SELECT CASE WHEN metric = 'up' AND tags['job'] = 'kafka' THEN 'queue_status'
                WHEN metric = 'kafka_consumergroup_lag' THEN 'consumer_lag'
                WHEN metric = 'flink_jobmanager_job_status' THEN 'job_status'
                WHEN metric = 'flink_jobmanager_job_lastCheckpointDuration'
                    THEN 'checkpoint_duration'
                WHEN metric = 'elasticsearch_cluster_health_status' THEN 'cluster_health'
                WHEN metric = 'elasticsearch_indices_docs' AND contains(tags['index'], 'recent')
                    THEN 'document_count'
                WHEN metric = 'databricks_cluster_status' THEN 'cluster_status'
                WHEN metric = 'databricks_sql_query_duration_seconds' THEN 'query_performance'
           END AS panel,
           series AS labels, tick_us, value
    FROM latest
    UNION ALL
    SELECT CASE metric WHEN 'kafka_topic_partition_current_offset' THEN 'flow_rates'
                WHEN 'flink_taskmanager_job_task_operator_numRecordsOut' THEN 'records_processed'
                WHEN 'elasticsearch_indices_search_query_time_seconds' THEN 'query_latency'
                WHEN 'databricks_delta_operations_count' THEN 'table_operations'
           END,
           series, tick_us, value
    FROM rates
    UNION ALL
    SELECT 'messages_in', coalesce('topic=' || tags['topic'], ''), tick_us, sum(value)
    FROM rates
    WHERE metric = 'kafka_server_brokertopicmetrics_messagesin_total'
    GROUP BY ALL
    UNION ALL
    SELECT 'health', coalesce('site=' || tags['site'], ''), tick_us, 100 * avg(value)
    FROM latest
    WHERE metric = 'up' AND tags['job'] IN ('kafka', 'flink', 'elasticsearch', 'databricks')
    GROUP BY ALL
)
SELECT panel, labels, timezone('UTC', make_timestamp(tick_us)) AS tick, value
FROM panels
WHERE panel IS NOT NULL
  AND tick BETWEEN TIMESTAMPTZ '2024-01-30 18:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
