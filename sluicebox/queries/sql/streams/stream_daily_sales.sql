SELECT order_day AS sales_date, order_status, count(*) AS order_count, sum(total_amount) AS revenue
FROM live_orders
GROUP BY ALL
