-- When each run of true ticks became pending, fired and was resolved.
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
           15000000 * unnest(range((us + 14999999) // 15000000, (us + 300000000) // 15000000 + 1))
               AS tick_us
    FROM samples
), latest AS (
    SELECT * FROM seen
    QUALIFY row_number() OVER (PARTITION BY metric, series, tick_us ORDER BY us DESC) = 1
), clock AS (
    SELECT epoch_us(max(ts)) AS now_us FROM metric_samples
), true_ticks AS (
    SELECT 'health_critical' AS rule, coalesce('site=' || tags['site'], '') AS labels, tick_us,
           300 AS wait, 'critical' AS severity
    FROM latest
    WHERE metric = 'up' AND tags['job'] IN ('kafka', 'flink', 'elasticsearch', 'databricks')
    GROUP BY ALL
    HAVING avg(value) < 0.8
    UNION ALL
    SELECT 'high_lag', series, tick_us, 600, 'warning' FROM latest
    WHERE metric = 'kafka_consumergroup_lag' AND value > 10000
    UNION ALL
    SELECT 'cluster_yellow', series, tick_us, 300, 'warning' FROM latest
    WHERE metric = 'elasticsearch_cluster_health_status' AND tags['color'] = 'yellow' AND value = 1
    UNION ALL
    SELECT 'job_failed', series, tick_us, 60, 'critical' FROM latest
    WHERE metric = 'flink_jobmanager_job_status' AND tags['status'] = 'FAILED' AND value = 1
), numbered AS (
    SELECT *, tick_us // 15000000 - row_number() OVER (PARTITION BY rule, labels ORDER BY tick_us)
        AS run
    FROM true_ticks
    WHERE tick_us <= (SELECT now_us FROM clock)
), runs AS (
    SELECT rule, labels, severity, min(tick_us) AS first_us, max(tick_us) AS last_us,
           min(tick_us) + wait * 1000000 AS due_us
    FROM numbered
    GROUP BY rule, labels, severity, wait, run
), changes AS (
    SELECT rule, labels, first_us AS tick_us, 'pending' AS state FROM runs
    UNION ALL
    SELECT rule, labels, due_us, 'firing' FROM runs WHERE due_us <= last_us
    UNION ALL
    SELECT rule, labels, last_us + 15000000, 'resolved' FROM runs
    WHERE due_us <= last_us AND last_us + 15000000 <= (SELECT now_us FROM clock)
)
SELECT rule, labels, timezone('UTC', make_timestamp(tick_us)) AS tick, state FROM changes
