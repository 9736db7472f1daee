SELECT payment_id, order_id, amount, payment_status, payment_method, transaction_id,
    make_timestamptz(payment_date_raw) AS payment_date, make_timestamptz(updated_at_raw) AS updated_at,
    coalesce(payment_status = 'FAILED', false) AS is_failed, cdc_lsn, cdc_event_timestamp, is_deleted,
    1 = row_number() OVER (PARTITION BY payment_id ORDER BY cdc_lsn DESC, source_file_name DESC) AS is_current,
    source_file_name
FROM silver_payments
