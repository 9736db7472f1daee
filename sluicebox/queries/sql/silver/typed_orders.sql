-- Money goes through text, so that it is rounded as written and not as a binary fraction.
SELECT image.order_id, image.customer_id, image.order_date AS order_date_raw, image.order_status,
    TRY_CAST(image.total_amount::VARCHAR AS DECIMAL(10, 2)) AS total_amount, image.city, image.state,
    image.updated_at AS updated_at_raw, op AS cdc_operation, lsn AS cdc_lsn,
    make_timestamptz(ts_ms * 1000) AS cdc_event_timestamp, coalesce(op = 'd', false) AS is_deleted,
    source_file_name, ingestion_timestamp,
    MAP {
        'order_id:not_null': image.order_id IS NOT NULL,
        'customer_id:not_null': is_deleted OR image.customer_id IS NOT NULL,
        'total_amount:greater_than': is_deleted OR total_amount > 0
    } AS shipped
FROM (SELECT *, if(op = 'd', before, after) AS image FROM cdc_orders)
