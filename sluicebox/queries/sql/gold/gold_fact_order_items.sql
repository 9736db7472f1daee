SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_amount, item_total,
    quantity * unit_price::DECIMAL(38, 2) AS gross_amount, created_at, cdc_lsn, cdc_event_timestamp, is_deleted,
    1 = row_number() OVER (PARTITION BY order_item_id ORDER BY cdc_lsn DESC, source_file_name DESC) AS is_current,
    source_file_name
FROM silver_order_items
