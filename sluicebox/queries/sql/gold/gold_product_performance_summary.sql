SELECT product_id, product_name, category, brand, count(DISTINCT order_id) AS order_count,
    sum(quantity)::BIGINT AS units, sum(gross_amount) AS gross_revenue, sum(discount_amount) AS total_discount,
    sum(gross_amount - discount_amount) AS net_revenue
FROM live_items
LEFT JOIN gold_dim_product_scd1 USING (product_id)
GROUP BY ALL
