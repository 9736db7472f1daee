WITH envelopes AS (
    SELECT folder, file_path,
        CASE WHEN json_type(record, '$.payload.op') = 'VARCHAR' THEN record ->> '$.payload.op' END AS op, [
        TRY_CAST(regexp_extract(json_extract(record, '$.payload.' || path)::VARCHAR, '^-?\d+$') AS BIGINT)
        FOR path IN [
            'source.lsn', 'source.txId', 'ts_ms',
            'before.' || folder[:-2] || '_id', 'after.' || folder[:-2] || '_id'
        ]
    ] AS numbers
    FROM json_records
    WHERE folder IN ('customers', 'orders', 'order_items', 'payments')
)
SELECT folder AS source_system, file_path AS source_file_name, op, numbers[1] AS lsn, numbers[2] AS tx_id,
    make_timestamptz(numbers[3] * 1000) AS event_time, numbers[4] AS before_id, numbers[5] AS after_id
FROM envelopes
