SELECT event_time, log_level,
    regexp_extract(spaced, ' service=([^ ]+)', 1) AS service,
    regexp_extract(spaced, ' event=([^ ]+)', 1) AS event_name,
    TRY_CAST(regexp_extract(spaced, ' order_id=(\d+)', 1) AS BIGINT) AS order_id,
    TRY_CAST(regexp_extract(spaced, ' customer_id=(\d+)', 1) AS BIGINT) AS customer_id,
    TRY_CAST(regexp_extract(spaced, ' payment_id=(\d+)', 1) AS BIGINT) AS payment_id,
    TRY_CAST(regexp_extract(spaced, ' amount=([\d.]+)', 1) AS DECIMAL(10, 2)) AS amount,
    regexp_extract(spaced, ' transaction_id=([^ ]+)', 1) AS transaction_id,
    TRY_CAST(regexp_extract(spaced, ' product_id=(\d+)', 1) AS BIGINT) AS product_id,
    TRY_CAST(regexp_extract(spaced, ' stock_quantity=(\d+)', 1) AS BIGINT) AS stock_quantity,
    TRY_CAST(regexp_extract(spaced, ' reorder_level=(\d+)', 1) AS BIGINT) AS reorder_level,
    regexp_extract(spaced, ' carrier=([^ ]+)', 1) AS carrier,
    regexp_extract(spaced, ' tracking_id=([^ ]+)', 1) AS tracking_id,
    regexp_extract(spaced, ' status=([^ ]+)', 1) AS status,
    raw_line, source_file_name, ingestion_timestamp
FROM log_headers
WHERE source_system = 'app_events_logs'
