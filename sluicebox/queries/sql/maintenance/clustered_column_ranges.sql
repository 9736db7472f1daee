-- What clustering the facts may not change.
WITH clustered(table_name, column_name, numbers) AS (
    SELECT 'fact_orders', 'customer_id', list(customer_id) FROM gold_fact_orders
    UNION ALL SELECT 'fact_orders', 'order_date', list(epoch_us(order_date)) FROM gold_fact_orders
    UNION ALL SELECT 'fact_payments', 'order_id', list(order_id) FROM gold_fact_payments
    UNION ALL SELECT 'fact_payments', 'payment_date', list(epoch_us(payment_date)) FROM gold_fact_payments
    UNION ALL SELECT 'fact_order_items', 'product_id', list(product_id) FROM gold_fact_order_items
    UNION ALL SELECT 'fact_order_items', 'order_id', list(order_id) FROM gold_fact_order_items
)
SELECT table_name, column_name, coalesce(len(numbers), 0) AS row_count,
    row_count - coalesce(list_count(numbers), 0) AS null_count,
    list_min(numbers) AS min_value, list_max(numbers) AS max_value
FROM clustered
