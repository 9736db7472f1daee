-- The layout report without its file counts and sizes.
SELECT timezone('UTC', order_date)::DATE AS order_day, count(*) AS row_count,
    min(customer_id) AS min_customer_id, max(customer_id) AS max_customer_id,
    min(order_date) AS min_order_date, max(order_date) AS max_order_date
FROM gold_fact_orders
GROUP BY ALL
