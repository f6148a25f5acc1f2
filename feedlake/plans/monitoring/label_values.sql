-- The choices for the dashboard's variables.
SELECT DISTINCT variable, value
FROM (
    SELECT 'job' AS variable, labels['job'] AS value FROM metric_samples WHERE metric = 'up'
    UNION ALL
    SELECT 'instance', labels['instance'] FROM metric_samples
    WHERE metric = 'up' AND labels['job'] IN ('kafka', 'flink')
    UNION ALL
    SELECT 'topic', labels['topic'] FROM metric_samples
    WHERE metric = 'kafka_topic_partition_current_offset'
)
WHERE value <> ''
