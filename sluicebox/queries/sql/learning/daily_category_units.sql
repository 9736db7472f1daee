SELECT category, item_day, sum(quantity)::BIGINT AS units
FROM live_items
JOIN gold_dim_product_scd1 USING (product_id)
WHERE category IS NOT NULL AND item_day IS NOT NULL
GROUP BY ALL
