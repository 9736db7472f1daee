SELECT 'order_customer' AS relation, order_id AS child_id, customer_id::VARCHAR AS parent_id
FROM live_orders
WHERE customer_id NOT IN (SELECT customer_id FROM gold_dim_customer_scd2 WHERE is_current)
UNION ALL
SELECT 'item_order', order_item_id, order_id::VARCHAR FROM live_items ANTI JOIN live_orders USING (order_id)
UNION ALL
SELECT 'payment_order', payment_id, order_id::VARCHAR FROM live_payments ANTI JOIN live_orders USING (order_id)
UNION ALL
SELECT 'item_product', order_item_id, product_id::VARCHAR
FROM live_items
ANTI JOIN gold_dim_product_scd1 USING (product_id)
UNION ALL
SELECT 'product_vendor', product_id, vendor_id
FROM gold_dim_product_scd1
ANTI JOIN gold_dim_vendor USING (vendor_id)
WHERE vendor_id IS NOT NULL
