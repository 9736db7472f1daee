SELECT order_day AS sales_date, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
    sum(total_amount) AS revenue, revenue::DOUBLE / order_count AS avg_order_value
FROM live_orders
GROUP BY order_day
