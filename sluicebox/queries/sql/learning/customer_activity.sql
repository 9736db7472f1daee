-- The measures that customers are segmented by.
SELECT customer_id, (max(max(order_day)) OVER () - max(order_day))::INTEGER AS recency_days,
    count(*) AS order_count, sum(total_amount) AS total_spend
FROM live_orders
WHERE order_day IS NOT NULL AND customer_id <> 1000
GROUP BY customer_id
