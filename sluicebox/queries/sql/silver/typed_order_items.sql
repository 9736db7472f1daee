SELECT image.order_item_id, image.order_id, image.product_id, image.quantity,
    TRY_CAST(image.unit_price::VARCHAR AS DECIMAL(10, 2)) AS unit_price,
    TRY_CAST(image.item_total::VARCHAR AS DECIMAL(10, 2)) AS item_total,
    TRY_CAST(image.discount_amount::VARCHAR AS DECIMAL(10, 2)) AS discount_amount,
    make_timestamptz(image.created_at) AS created_at, op AS cdc_operation, lsn AS cdc_lsn,
    make_timestamptz(ts_ms * 1000) AS cdc_event_timestamp, coalesce(op = 'd', false) AS is_deleted,
    source_file_name, ingestion_timestamp,
    MAP {
        'order_item_id:not_null': image.order_item_id IS NOT NULL,
        'order_id:not_null': is_deleted OR image.order_id IS NOT NULL,
        'product_id:not_null': is_deleted OR image.product_id IS NOT NULL,
        'quantity:greater_than': is_deleted OR image.quantity > 0,
        'unit_price:greater_than': is_deleted OR unit_price > 0,
        'item_total:greater_than_equal': is_deleted OR item_total >= 0,
        'discount_amount:greater_than_equal': is_deleted OR discount_amount >= 0
    } AS shipped
FROM (SELECT *, if(op = 'd', before, after) AS image FROM cdc_order_items)
