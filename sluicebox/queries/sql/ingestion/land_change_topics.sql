SELECT topic, topic_partition, message_offset, source_name,
    CASE
        WHEN source_name IS NULL THEN 'unmapped'
        WHEN is_tombstone THEN 'tombstone'
        WHEN envelope IS NULL THEN 'malformed'
        ELSE 'landed'
    END AS outcome,
    CASE WHEN outcome = 'landed' THEN op END AS op,
    CASE WHEN outcome = 'landed' THEN lsn END AS lsn
FROM message_envelopes
