SELECT image.payment_id, image.order_id, TRY_CAST(image.payment_amount::VARCHAR AS DECIMAL(10, 2)) AS amount,
    image.payment_status, image.payment_method, image.transaction_id, image.payment_date AS payment_date_raw,
    image.updated_at AS updated_at_raw, op AS cdc_operation, lsn AS cdc_lsn,
    make_timestamptz(ts_ms * 1000) AS cdc_event_timestamp, coalesce(op = 'd', false) AS is_deleted,
    source_file_name, ingestion_timestamp,
    MAP {
        'payment_id:not_null': image.payment_id IS NOT NULL,
        'order_id:not_null': is_deleted OR image.order_id IS NOT NULL,
        'amount:greater_than': is_deleted OR amount > 0,
        'payment_status:allowed_values':
            is_deleted OR image.payment_status IN ('SUCCESS', 'FAILED', 'PENDING', 'REFUNDED')
    } AS shipped
FROM (SELECT *, if(op = 'd', before, after) AS image FROM cdc_payments)
