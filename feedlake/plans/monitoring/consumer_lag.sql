-- The newest end offset minus the newest committed offset.
WITH offsets AS (
    SELECT metric, labels['site'] AS site, labels['consumergroup'] AS consumergroup,
           labels['topic'] AS topic, labels['partition'] AS partition_label, ts, value
    FROM metric_samples
    WHERE isfinite(value) AND site IS NOT NULL AND topic IS NOT NULL AND partition_label IS NOT NULL
), commits AS (
    SELECT * FROM offsets
    WHERE metric = 'kafka_consumergroup_current_offset' AND consumergroup IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site, consumergroup, topic, partition_label ORDER BY ts DESC, value DESC
    ) = 1
), ends AS (
    SELECT * FROM offsets
    WHERE metric = 'kafka_topic_partition_current_offset'
    QUALIFY row_number() OVER (
        PARTITION BY site, topic, partition_label ORDER BY ts DESC, value DESC
    ) = 1
)
SELECT site, commits.consumergroup, topic, partition_label, commits.value AS committed_offset,
       ends.value AS end_offset, ends.value - commits.value AS lag
FROM commits
LEFT JOIN ends USING (site, topic, partition_label)
