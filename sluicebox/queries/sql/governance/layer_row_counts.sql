-- The rows of every layer when bronze holds just the exported tables.
WITH bronze(table_name, row_count) AS (
    SELECT 'customers', count(*) FROM cdc_customers
    UNION ALL SELECT 'orders', count(*) FROM cdc_orders
    UNION ALL SELECT 'order_items', count(*) FROM cdc_order_items
    UNION ALL SELECT 'payments', count(*) FROM cdc_payments
    UNION ALL SELECT 'product_catalog', count(*) FROM product_catalog
    UNION ALL SELECT 'inventory_snapshot', count(*) FROM inventory_snapshot
    UNION ALL SELECT 'vendor_master', count(*) FROM vendor_master
    UNION ALL SELECT 'clickstream_logs', count(*) FROM log_lines WHERE source_system = 'clickstream_logs'
    UNION ALL SELECT 'app_events_logs', count(*) FROM log_lines WHERE source_system = 'app_events_logs'
    UNION ALL SELECT 'payment_gateway_logs', count(*) FROM log_lines WHERE source_system = 'payment_gateway_logs'
), silver(table_name, row_count) AS (
    SELECT 'customers', count(*) FROM silver_customers
    UNION ALL SELECT 'orders', count(*) FROM silver_orders
    UNION ALL SELECT 'order_items', count(*) FROM silver_order_items
    UNION ALL SELECT 'payments', count(*) FROM silver_payments
    UNION ALL SELECT 'product_catalog', count(*) FROM silver_product_catalog
    UNION ALL SELECT 'inventory_snapshot', count(*) FROM silver_inventory_snapshot
    UNION ALL SELECT 'vendor_master', count(*) FROM silver_vendor_master
    UNION ALL SELECT 'clickstream_logs', count(*) FROM silver_clickstream_logs
    UNION ALL SELECT 'app_events_logs', count(*) FROM silver_app_events_logs
    UNION ALL SELECT 'payment_gateway_logs', count(*) FROM silver_payment_gateway_logs
), gold(table_name, row_count) AS (
    SELECT 'dim_product', count(*) FROM gold_dim_product_scd1
    UNION ALL SELECT 'dim_customer', count(*) FROM gold_dim_customer_scd2
    UNION ALL SELECT 'dim_vendor', count(*) FROM gold_dim_vendor
    UNION ALL SELECT 'fact_orders', count(*) FROM gold_fact_orders
    UNION ALL SELECT 'fact_order_items', count(*) FROM gold_fact_order_items
    UNION ALL SELECT 'fact_payments', count(*) FROM gold_fact_payments
    UNION ALL SELECT 'daily_sales_summary', count(*) FROM gold_daily_sales_summary
    UNION ALL SELECT 'payment_failure_summary', count(*) FROM gold_payment_failure_summary
    UNION ALL SELECT 'product_performance_summary', count(*) FROM gold_product_performance_summary
    UNION ALL SELECT 'customer_360_summary', count(*) FROM gold_customer_360_summary
    UNION ALL SELECT 'inventory_alert_summary', count(*) FROM gold_inventory_alert_summary
)
SELECT 'bronze' AS layer, table_name, row_count, 0::BIGINT AS rejected_count FROM bronze
UNION ALL
SELECT 'silver', table_name, silver.row_count, bronze.row_count - silver.row_count
FROM silver JOIN bronze USING (table_name)
UNION ALL
SELECT 'gold', table_name, row_count, 0 FROM gold
