WITH sent AS (
    SELECT source_name AS table_name,
        TRY_CAST(regexp_extract(json_extract(image, source_name[:-2] || '_id')::VARCHAR, '^-?\d+$') AS BIGINT) AS id, lsn
    FROM topic_messages
    JOIN message_envelopes USING (topic, topic_partition, message_offset)
    WHERE id IS NOT NULL AND lsn IS NOT NULL
)
SELECT table_name, id AS record_id, lsn, count(*) AS message_count, coalesce(lsn < reached, false) AS is_overdue
FROM sent
ANTI JOIN change_events USING (table_name, id, lsn)
LEFT JOIN (SELECT table_name, max(lsn) AS reached FROM change_events GROUP BY ALL) USING (table_name)
GROUP BY ALL
