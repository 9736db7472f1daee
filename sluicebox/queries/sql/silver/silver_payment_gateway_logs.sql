SELECT event_time, log_level,
    regexp_extract(spaced, ' gateway=([^ ]+)', 1) AS gateway,
    regexp_extract(spaced, ' event=([^ ]+)', 1) AS event_name,
    TRY_CAST(regexp_extract(spaced, ' order_id=(\d+)', 1) AS BIGINT) AS order_id,
    TRY_CAST(regexp_extract(spaced, ' payment_id=(\d+)', 1) AS BIGINT) AS payment_id,
    TRY_CAST(regexp_extract(spaced, ' amount=([\d.]+)', 1) AS DECIMAL(10, 2)) AS amount,
    regexp_extract(spaced, ' status=([^ ]+)', 1) AS status,
    regexp_extract(spaced, ' failure_reason=([^ ]+)', 1) AS failure_reason,
    regexp_extract(spaced, ' transaction_id=([^ ]+)', 1) AS transaction_id,
    regexp_extract(spaced, ' refund_id=([^ ]+)', 1) AS refund_id,
    raw_line, source_file_name, ingestion_timestamp
FROM log_headers
WHERE source_system = 'payment_gateway_logs'
