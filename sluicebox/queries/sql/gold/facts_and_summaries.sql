-- The rows of all facts and summaries after a full rebuild.
SELECT table_name, source_file_name, sales_date, payment_day, payment_method, product_id, customer_id,
    warehouse_location, order_id, order_item_id, payment_id, is_deleted, is_current, order_count, customer_count,
    revenue, payment_count, failed_count, failed_amount, category, units, net_revenue, total_spend, first_order_at,
    last_order_at, email, stock_quantity, alert_status
FROM (
    SELECT 'fact_orders' AS table_name, * FROM gold_fact_orders
    UNION ALL BY NAME SELECT 'fact_order_items' AS table_name, * FROM gold_fact_order_items
    UNION ALL BY NAME SELECT 'fact_payments' AS table_name, * FROM gold_fact_payments
    UNION ALL BY NAME SELECT 'daily_sales_summary' AS table_name, * FROM gold_daily_sales_summary
    UNION ALL BY NAME SELECT 'payment_failure_summary' AS table_name, * FROM gold_payment_failure_summary
    UNION ALL BY NAME SELECT 'product_performance_summary' AS table_name, * FROM gold_product_performance_summary
    UNION ALL BY NAME SELECT 'customer_360_summary' AS table_name, * FROM gold_customer_360_summary
    UNION ALL BY NAME SELECT 'inventory_alert_summary' AS table_name, * FROM gold_inventory_alert_summary
)
