-- What a consumer reads from the start of every partition.
SELECT topic, partition_no, count(*) AS n_messages, min(offset_no) AS first_offset,
       max(offset_no) AS last_offset, CAST(coalesce(sum(strlen(message)), 0) AS BIGINT) AS n_bytes
FROM topic_messages
GROUP BY ALL
