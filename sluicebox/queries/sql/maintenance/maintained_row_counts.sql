-- What no maintenance operation may change.
WITH facts(table_name, row_count, distinct_ids) AS (
    SELECT 'fact_orders', count(*), count(DISTINCT order_id) FROM gold_fact_orders
    UNION ALL SELECT 'fact_order_items', count(*), count(DISTINCT order_item_id) FROM gold_fact_order_items
    UNION ALL SELECT 'fact_payments', count(*), count(DISTINCT payment_id) FROM gold_fact_payments
), dimensions AS (
    SELECT 'dim_product', count(*), count(DISTINCT product_id) FROM gold_dim_product_scd1
    UNION ALL SELECT 'dim_customer', count(*), count(DISTINCT customer_id) FROM gold_dim_customer_scd2
)
SELECT *, unnest(['write', 'compact', 'cluster', 'expire']) AS operation FROM facts
UNION ALL
SELECT *, unnest(['write', 'expire']) FROM dimensions
