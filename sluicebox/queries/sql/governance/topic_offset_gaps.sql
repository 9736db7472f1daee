SELECT topic, topic_partition, lag(message_offset) OVER offsets + 1 AS first_missing,
    message_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing_count,
    lag(message_time) OVER offsets AS time_before, message_time AS time_after
FROM (SELECT DISTINCT topic, topic_partition, message_offset, message_time FROM topic_messages)
WINDOW offsets AS (PARTITION BY topic, topic_partition ORDER BY message_offset)
QUALIFY missing_count > 0
