SELECT DISTINCT customer_id, product_id, order_day < DATE '2026-04-01' AS is_training
FROM live_items
JOIN live_orders USING (order_id)
WHERE order_day IS NOT NULL AND customer_id <> 1000
