SELECT order_id, customer_id, order_status, make_timestamptz(order_date_raw) AS order_date, total_amount,
    city, state, make_timestamptz(updated_at_raw) AS updated_at, cdc_lsn, cdc_event_timestamp, is_deleted,
    1 = row_number() OVER (PARTITION BY order_id ORDER BY cdc_lsn DESC, source_file_name DESC) AS is_current,
    source_file_name
FROM silver_orders
