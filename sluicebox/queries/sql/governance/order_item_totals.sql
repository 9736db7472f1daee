SELECT count(*) AS total_order_items, count(DISTINCT order_item_id) AS distinct_order_items,
    sum(quantity)::BIGINT AS total_quantity, sum(quantity * unit_price::DECIMAL(38, 2)) AS total_item_amount
FROM silver_order_items
