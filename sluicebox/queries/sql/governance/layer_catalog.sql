WITH sizes(table_name, row_count) AS (
    SELECT 'cdc_customers', count(*) FROM cdc_customers
    UNION ALL SELECT 'cdc_orders', count(*) FROM cdc_orders
    UNION ALL SELECT 'cdc_order_items', count(*) FROM cdc_order_items
    UNION ALL SELECT 'cdc_payments', count(*) FROM cdc_payments
    UNION ALL SELECT 'product_catalog', count(*) FROM product_catalog
    UNION ALL SELECT 'inventory_snapshot', count(*) FROM inventory_snapshot
    UNION ALL SELECT 'vendor_master', count(*) FROM vendor_master
    UNION ALL SELECT 'log_lines', count(*) FROM log_lines
)
SELECT table_name, column_name, ordinal_position::INTEGER AS position,
    replace(lower(regexp_extract(data_type, '^\w+')), 'varchar', 'string') AS data_type, row_count
FROM information_schema.columns
JOIN sizes USING (table_name)
