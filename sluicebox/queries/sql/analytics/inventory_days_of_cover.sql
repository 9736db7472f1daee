WITH recent AS (
    SELECT product_id, sum(quantity)::BIGINT AS units
    FROM live_items
    WHERE item_day > (SELECT max(item_day) - 28 FROM live_items)
    GROUP BY ALL
)
SELECT product_id, sum(stock_quantity)::BIGINT AS total_stock,
    count(*) FILTER (alert_status <> 'OK') AS alert_warehouses, coalesce(units, 0) AS recent_units,
    total_stock * 28 / units AS days_of_cover
FROM gold_inventory_alert_summary
LEFT JOIN recent USING (product_id)
GROUP BY product_id, units
