SELECT *, epoch_ms(date_trunc('millisecond', ingestion_timestamp)) - ts_ms AS lag_ms
FROM (
    SELECT 'customers' AS table_name, if(op = 'd', before.customer_id, after.customer_id) AS id,
        * EXCLUDE (before, after)
    FROM cdc_customers
    UNION ALL
    SELECT 'orders', if(op = 'd', before.order_id, after.order_id), * EXCLUDE (before, after)
    FROM cdc_orders
    UNION ALL
    SELECT 'order_items', if(op = 'd', before.order_item_id, after.order_item_id), * EXCLUDE (before, after)
    FROM cdc_order_items
    UNION ALL
    SELECT 'payments', if(op = 'd', before.payment_id, after.payment_id), * EXCLUDE (before, after)
    FROM cdc_payments
)
