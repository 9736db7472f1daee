-- Every distinct message with its route, and its value if that is one JSON object.
SELECT topic, topic_partition, message_offset, message_value IS NULL AS is_tombstone,
    nullif(regexp_extract(topic, '^shop\.public\.(customers|orders|order_items|payments)$', 1), '') AS source_name,
    CASE WHEN json_type(document) = 'OBJECT' THEN document END AS envelope,
    envelope ->> '$.payload.op' AS op,
    TRY_CAST(regexp_extract((envelope -> '$.payload.source.lsn')::VARCHAR, '^-?\d+$') AS BIGINT) AS lsn,
    TRY_CAST(regexp_extract((envelope -> '$.payload.ts_ms')::VARCHAR, '^-?\d+$') AS BIGINT) AS ts_ms,
    json_extract(envelope, if(op = 'd', '$.payload.before', '$.payload.after')) AS image
FROM (
    SELECT *, TRY_CAST(try(decode(message_value)) AS JSON) AS document
    FROM (SELECT DISTINCT topic, topic_partition, message_offset, message_value FROM topic_messages)
)
