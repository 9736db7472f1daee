SELECT DISTINCT source_name,
    TRY_CAST(regexp_extract(json_extract(image, source_name[:-2] || '_id')::VARCHAR, '^-?\d+$') AS BIGINT) AS record_id,
    lsn, op
FROM message_envelopes
WHERE record_id IS NOT NULL AND lsn IS NOT NULL
